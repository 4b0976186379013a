"""Data sources: typed tables, streams and external services."""
