"""Structured Streaming jobs over raw log lines arriving as files."""
