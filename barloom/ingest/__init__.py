"""Parsing and validation for the five raw file types: history, exchange, uploads, trades and universes."""
