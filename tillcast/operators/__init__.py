"""Transformations for the intraday report. Each takes DataFrames and returns a DataFrame."""
