"""Column expressions built entirely from Spark built-in functions, with no Python UDFs."""
