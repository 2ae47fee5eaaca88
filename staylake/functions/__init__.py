"""Column expressions for type casting, missing-value handling and sorting."""
