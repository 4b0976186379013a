"""Tidegate: risk scoring of cryptocurrency withdrawals on Apache Spark."""

__version__ = "0.1.0"
