"""Text, review and station reports, each implemented as a DataFrame transformation."""
