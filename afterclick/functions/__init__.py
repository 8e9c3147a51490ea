"""Column expressions for time arithmetic and text parsing, using only built-in Spark functions."""
