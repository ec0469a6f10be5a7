"""Column expressions for timestamps, amounts and predicates, using only built-in Spark functions."""
