"""Structured Streaming monitors over arriving audit and booking rows."""
