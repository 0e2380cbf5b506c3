"""Structured Streaming jobs that keep log-derived tags and the profile current."""
