"""Structured Streaming jobs over the ratings delivery feed."""
