"""Reusable DataFrame operations. They take DataFrames and parameters, never paths."""
