"""Column expressions that use built-in Spark functions and tolerate malformed input."""
