"""Structured Streaming jobs over the engagement counters."""
