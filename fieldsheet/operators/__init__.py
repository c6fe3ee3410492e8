"""Table operators. Each takes DataFrames and returns a DataFrame or a fitted model."""
