"""Column expressions: every function takes and returns ``Column`` objects
built from Spark's native functions, so they stay inside generated code."""
