"""Structured Streaming jobs over arriving visit and quote files."""
