"""Readers: raw tables, CSV exports and landed market-data API responses."""
