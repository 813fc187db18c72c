"""Structured Streaming forms of the attribution."""
