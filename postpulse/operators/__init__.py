"""General-purpose DataFrame operators that stay distributed regardless of data skew."""
