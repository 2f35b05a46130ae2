"""Data sources and storage: input tables, log files, uploads and the shared workspace."""
