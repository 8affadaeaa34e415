"""Column expressions for cleaning and parsing legacy text, using Spark's built-in functions."""
