"""Column expressions for parsing, timezone-naive timestamps, exact ratios and geometry."""
