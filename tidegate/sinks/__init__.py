"""Data sinks: durable output tables and shared scratch storage."""
