"""Restartable batch jobs that write files or tables."""
