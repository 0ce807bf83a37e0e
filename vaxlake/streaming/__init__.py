"""Structured Streaming jobs over arriving dose files."""
