"""Readers of raw tables and landed JSON payloads, and guarded table sinks."""
