"""Structured Streaming jobs over landed live documents and the fetch log."""
