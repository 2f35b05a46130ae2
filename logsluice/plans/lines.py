"""Queries that read, parse, validate and filter individual log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators import filters, parsing
from logsluice.plans.inputs import load_lines, load_uploaded_lines
from logsluice.settings import STANDARD
from logsluice.sources.tables import POSITION_COLUMNS


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all uploaded log files, plain or compressed, from a directory tree."""
    return load_uploaded_lines(spark, data_dir)


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its parsed time of day, level and payload, where present."""
    return _load_parsed_logs(spark, data_dir).select(
        *POSITION_COLUMNS, "line", "tod_ms", "level", "payload"
    )


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with the reason, if any, that it would fail a strict report."""
    return parsing.validate_logs(load_lines(spark, data_dir)).select(
        *POSITION_COLUMNS, "line", "reject_reason"
    )


def level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a level token, at any position in a line."""
    return parsing.level_tokens(load_lines(spark, data_dir)).select(
        *POSITION_COLUMNS, "line", "level"
    )


def assign_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line both its fixed-width interval and its legacy mode 2 interval."""
    assigned = parsing.assign_intervals(_load_parsed_logs(spark, data_dir), STANDARD)
    return assigned.select(
        *POSITION_COLUMNS, "bucket", "interval_label", "legacy_bucket", "legacy_label"
    )


def flag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line is a hit and whether it is in the time range, and add its payload length."""
    flagged = parsing.flag_matches(_load_parsed_logs(spark, data_dir), STANDARD)
    return flagged.select(*POSITION_COLUMNS, "hit", "in_range", "payload_len")


def filter_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose payload contains the pattern."""
    return filters.filter_pattern(_load_parsed_logs(spark, data_dir)).select(
        *POSITION_COLUMNS, "line", "payload"
    )


def filter_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines logged at ERROR level."""
    return filters.filter_level(_load_parsed_logs(spark, data_dir), "ERROR").select(
        *POSITION_COLUMNS, "line"
    )


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines logged within the time range, regardless of date."""
    logs = filters.prefilter_time_range(_load_parsed_logs(spark, data_dir), STANDARD)
    return filters.filter_time_range(logs, STANDARD).select(
        *POSITION_COLUMNS, "line", "tod_ms"
    )


def _load_parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_logs(load_lines(spark, data_dir))
