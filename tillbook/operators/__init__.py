"""DataFrame transformations for analytics, data quality checks and table updates."""
