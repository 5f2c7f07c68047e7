"""Domain-agnostic operators for DataFrames and stored tables."""
