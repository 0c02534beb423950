"""Structured Streaming versions of the staging load and the page extraction."""
