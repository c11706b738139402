"""Dataset-agnostic operators that accept and return DataFrames and models."""
