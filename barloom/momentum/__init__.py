"""The momentum strategy: signals, rankings, recommendations, their evaluation and backtests."""
