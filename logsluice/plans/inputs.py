"""Query input loaders that read raw or parsed log lines from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators.filters import prefilter_time_range
from logsluice.operators.parsing import parse_entries
from logsluice.settings import STANDARD
from logsluice.sources.tables import load_table
from logsluice.sources.uploads import read_uploads
from logsluice.sources.workspace import new_workspace_path


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw log lines as delivered."""
    return load_table(spark, data_dir, "log_lines")


def load_entries(
    spark: SparkSession, data_dir: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Load and parse well-formed lines, optionally filtered to ``levels``."""
    return parse_entries(load_lines(spark, data_dir), levels)


def load_entries_with_time_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse well-formed lines that may fall within the standard time range."""
    return parse_entries(prefilter_time_range(load_lines(spark, data_dir), STANDARD))


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse well-formed ERROR lines."""
    return load_entries(spark, data_dir, ["ERROR"])


def load_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``log_uploads`` into a directory tree and read the lines from it."""
    return read_uploads(
        load_table(spark, data_dir, "log_uploads"), new_workspace_path(spark, "uploads")
    )
