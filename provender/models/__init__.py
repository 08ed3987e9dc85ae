"""Statistical models. Each is fitted with Spark aggregates and saved as a plain table."""
