"""Structured Streaming jobs over the change and usage feeds."""
