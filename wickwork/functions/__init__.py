"""Column expressions for strict JSON parsing, UTC time arithmetic and trade validation."""
