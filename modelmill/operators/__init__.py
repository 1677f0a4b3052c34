"""Operators that take DataFrames and return a transformed DataFrame or a fitted model."""
