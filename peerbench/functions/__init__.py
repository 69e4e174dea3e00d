"""Column expressions for parsing and formatting scalar values, using only Spark built-ins."""
