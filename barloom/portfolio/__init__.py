"""Account positions, valuation, cost basis, returns and execution quality."""
