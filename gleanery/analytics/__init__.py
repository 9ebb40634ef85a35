"""Analytical queries over a harvest or catalog. Each takes DataFrames and returns a DataFrame."""
