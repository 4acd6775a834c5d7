"""Structured Streaming jobs that update metrics incrementally and resume after a restart."""
