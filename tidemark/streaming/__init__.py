"""Structured Streaming jobs over the price-change feed and incoming files."""
