"""Column expressions for text, amounts, dates and CSV fields, using only Spark built-ins."""
