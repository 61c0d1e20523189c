"""Marketing, identity and data quality reports."""
