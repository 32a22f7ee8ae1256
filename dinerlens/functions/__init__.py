"""Column expressions built from Spark's native functions (no Python UDFs)."""
