"""Features, risk measures and models learned from price history."""
