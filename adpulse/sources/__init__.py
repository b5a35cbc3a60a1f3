"""Readers for raw logs, dictionaries and tables, and the report sinks."""
