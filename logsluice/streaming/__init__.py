"""Structured Streaming jobs that incrementally update stored results as log files arrive."""
