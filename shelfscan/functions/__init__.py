"""Column expressions for the domain rules; each is a native Spark expression."""
