"""Structured Streaming jobs for the live feed and the dump landing folder."""
