"""Structured Streaming jobs for deliveries that arrive incrementally."""
