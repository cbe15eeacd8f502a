"""Structured Streaming jobs over landing folders of sale files."""
