"""Full and incremental loads of the raw table."""
