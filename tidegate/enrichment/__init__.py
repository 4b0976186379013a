"""Sanctions screening and wallet age enrichment for withdrawal destinations."""
