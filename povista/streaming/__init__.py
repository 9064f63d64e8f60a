"""Structured Streaming jobs over landing order lines and status events."""
