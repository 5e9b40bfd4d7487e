"""Structured Streaming jobs that incrementally update tables as fetches and records arrive."""
