"""General Spark utilities: shared storage and skew-tolerant joins, sorts and graph algorithms."""
