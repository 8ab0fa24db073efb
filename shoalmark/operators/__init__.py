"""Domain-agnostic table operators that take DataFrames and column names and return DataFrames."""
