"""Structured Streaming jobs that incrementally update stored tables as bars, predictions and results arrive."""
