"""Analytical queries and reports. Each accepts stored tables or derived DataFrames as input."""
