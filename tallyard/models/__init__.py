"""Models trained on reviews and station readings."""
