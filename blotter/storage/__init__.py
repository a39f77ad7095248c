"""Storage layer: scratch space, atomically published tables and catalog registration."""
