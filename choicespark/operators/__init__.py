"""Admissions operators. Each takes and returns DataFrames and is independent of input paths."""
