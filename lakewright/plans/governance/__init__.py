"""Data quality checks, retention and privacy jobs."""
