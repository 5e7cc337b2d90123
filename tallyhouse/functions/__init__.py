"""Column functions for exact money, dates, text and hash-based sampling. Like Spark's, they take columns or names."""
