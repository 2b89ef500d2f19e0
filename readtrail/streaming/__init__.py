"""Structured Streaming jobs that keep tables up to date despite late or duplicate events."""
