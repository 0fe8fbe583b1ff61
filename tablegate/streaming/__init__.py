"""Structured Streaming jobs over arriving delivery files."""
