"""Structured Streaming jobs over the flight status feed and delivered files."""
