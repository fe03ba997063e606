"""Models of items and their traffic, trained and applied on Spark."""
