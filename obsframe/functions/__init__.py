"""Column expressions used across the operators; all built from Spark's own functions."""
