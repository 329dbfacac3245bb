"""Structured Streaming form of the page load."""
