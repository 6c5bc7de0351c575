"""Column expressions and exact global ranks built from Spark built-ins."""
