"""Structured Streaming jobs that update tables and query results as listings arrive."""
