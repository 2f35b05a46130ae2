"""Named queries that combine sources, operators and jobs using the standard settings.

Each takes a SparkSession and a data directory containing the tables in ``logsluice.sources.tables``, and
returns a DataFrame. Queries that write files use a new directory under ``spark.checkpoint.dir``. To
customize the output path or settings, call the underlying job or operator directly.
"""
