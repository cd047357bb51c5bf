"""Column expressions shared by the analyses (all Spark built-ins)."""
