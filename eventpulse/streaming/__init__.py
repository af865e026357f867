"""Structured Streaming jobs that consume polls and queue messages."""
