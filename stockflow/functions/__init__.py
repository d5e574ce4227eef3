"""Column expressions and ordered-aggregation helpers used by the operators."""
