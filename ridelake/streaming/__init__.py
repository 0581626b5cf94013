"""Structured Streaming jobs over the landing sources."""
