"""Column expressions for numbers, text, timestamps, row-wise statistics and deterministic random values."""
