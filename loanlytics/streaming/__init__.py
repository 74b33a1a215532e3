"""Structured Streaming jobs over the request table and the decision log."""
