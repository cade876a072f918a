"""Restartable Structured Streaming jobs for incoming order lines."""
