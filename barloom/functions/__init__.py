"""Column expressions for field parsing, price bar validation, dates and returns."""
