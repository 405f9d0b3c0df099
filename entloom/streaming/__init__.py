"""Structured Streaming queries that incrementally update the stores."""
