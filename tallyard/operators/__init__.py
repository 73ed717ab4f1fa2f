"""Table-agnostic DataFrame operators that handle data skew."""
