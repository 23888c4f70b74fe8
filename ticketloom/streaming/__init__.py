"""Structured Streaming jobs that incrementally update stored tables and resume where they left off after a restart."""
