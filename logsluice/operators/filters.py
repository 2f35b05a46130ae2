"""Filter lines by pattern, level or time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logsluice.functions import clock, patterns
from logsluice.settings import DEFAULT_PATTERN, Settings


def filter_pattern(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Keep the hits: lines whose payload contains a match. Text before the payload is ignored."""
    return logs.filter(patterns.is_hit(pattern))


def filter_level(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """Keep the lines whose level is exactly ``level``."""
    return logs.filter(col("level") == level)


def filter_time_range(logs: DataFrame, settings: Settings) -> DataFrame:
    """Keep the lines logged strictly between the start and the end time, on any day."""
    return logs.filter(clock.in_time_range(settings))


def prefilter_time_range(lines: DataFrame, settings: Settings) -> DataFrame:
    """Drop most lines outside the time range before parsing, keeping all lines inside it.

    Each line starts with its time, so a string comparison is enough and can be pushed down to the scan.
    """
    return lines.filter((col("line") > settings.start) & (col("line") < settings.end))


def filter_error_hits(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Keep the ERROR lines whose payload contains a match."""
    return logs.filter(patterns.is_error_hit(pattern))
