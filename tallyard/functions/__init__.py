"""Column expressions for tokenization, parsing, timestamp arithmetic and distances."""
