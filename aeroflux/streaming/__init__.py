"""Structured Streaming jobs of the three enrichment steps."""
