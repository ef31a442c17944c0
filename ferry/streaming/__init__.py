"""Structured Streaming loaders that survive stops and restarts."""
