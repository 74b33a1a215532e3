"""Readers, writers and output locations."""
