"""Barloom: end-of-day market data loading, quality control and momentum research on Apache Spark."""

__version__ = "0.1.0"
