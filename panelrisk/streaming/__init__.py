"""Structured Streaming jobs that incrementally update stored tables as statements and scores arrive."""
