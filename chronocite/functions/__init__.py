"""Column expressions for line parsing and formatting, coverage calculations and bitsets."""
