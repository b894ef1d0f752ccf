"""Structured Streaming jobs. Each processes the available files and returns a snapshot of its output table."""
