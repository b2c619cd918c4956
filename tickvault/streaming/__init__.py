"""Structured Streaming loaders that keep the stored bars current."""
