"""Tests for the tidegate library."""
