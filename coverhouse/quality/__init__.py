"""Source and warehouse data quality checks. Each returns a report without modifying its input."""
