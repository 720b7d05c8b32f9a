"""Column-level business rules: pure functions from Columns to Columns."""
