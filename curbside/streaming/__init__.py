"""Structured Streaming jobs over arriving trip records and requests."""
