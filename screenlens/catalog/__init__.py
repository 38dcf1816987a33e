"""The title catalog and credit analytics: data quality checks, reports and the cast network."""
