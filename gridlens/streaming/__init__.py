"""Structured Streaming versions of the report's building blocks."""
