"""Writers and readers for job output: report folders and persisted tables."""
