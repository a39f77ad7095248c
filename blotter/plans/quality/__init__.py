"""Data quality checks, profiling and reconciliation for the feed, raw table and models."""
