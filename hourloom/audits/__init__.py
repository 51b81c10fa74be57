"""Data quality checks on pulls and stored tables. Each takes DataFrames and returns a DataFrame of findings."""
