"""Structured Streaming jobs over the export streams."""
