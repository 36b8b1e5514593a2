"""Structured Streaming jobs over arriving activity logs."""
