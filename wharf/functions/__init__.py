"""Scalar Column expressions: CSV fields, strict conversions, time and JSON paths."""
