"""Idempotent batch jobs. Each takes storage locations and a clock, and writes its output tables."""
