"""Column-level helpers for missing values, seeded hashing, flag bitmasks and CSV text."""
