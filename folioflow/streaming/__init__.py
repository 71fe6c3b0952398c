"""Structured Streaming jobs over landed responses and price rows."""
