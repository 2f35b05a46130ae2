"""Queries that aggregate logs by level, interval, pattern or message template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.jobs.watchlist import scan_watchlist
from logsluice.operators import intervals, levels, matches, ordering, templates
from logsluice.operators.parsing import parse_entries
from logsluice.plans.inputs import (
    load_entries,
    load_entries_with_time_prefilter,
    load_errors,
    load_lines,
    load_uploaded_lines,
)
from logsluice.settings import STANDARD
from logsluice.sources.tables import load_table


def level_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per level."""
    return levels.level_message_counts(load_entries(spark, data_dir))


def level_rollup_by_app_and_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line counts, hit counts and max payload length per level by host, application and fleet."""
    files = load_table(spark, data_dir, "log_files")
    return levels.level_rollup_by_app_and_host(load_entries(spark, data_dir), files)


def upload_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, hit and in-range hit counts and max matching payload length per uploaded file and level."""
    return levels.level_totals(
        parse_entries(load_uploaded_lines(spark, data_dir)), STANDARD, by=["upload_id"]
    )


def thread_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and hits per thread and level, including threads whose names contain spaces."""
    return levels.thread_level_counts(load_lines(spark, data_dir))


def reconcile_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mode 3's level token counts with message counts to explain the excess tokens."""
    return levels.reconcile_level_counts(load_lines(spark, data_dir))


def missed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching messages that the reports miss by searching only the payload (the last token)."""
    return levels.missed_matches(load_entries(spark, data_dir))


def level_distribution_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and hits per level in each interval of the time range."""
    return intervals.level_distribution_by_interval(
        load_entries_with_time_prefilter(spark, data_dir), STANDARD
    )


def instances_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and distinct match counts and the most frequent match per interval and level."""
    return intervals.match_stats_by_interval(
        load_entries_with_time_prefilter(spark, data_dir), STANDARD
    )


def error_intervals_from_first_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERROR hits per file and interval, with intervals aligned to each file's first entry."""
    return intervals.error_intervals_from_first_entry(
        load_entries(spark, data_dir), STANDARD
    )


def reconcile_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mode 2 counts with fixed-width interval counts for each label."""
    return intervals.reconcile_error_intervals(load_errors(spark, data_dir), STANDARD)


def pattern_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each matched string per level."""
    return matches.pattern_instances(load_entries(spark, data_dir))


def longest_match_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each level's longest match and of the payload containing it."""
    return matches.longest_match_message(load_entries(spark, data_dir))


def longest_messages_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten messages per level by match length."""
    return matches.longest_messages_per_level(load_entries(spark, data_dir))


def multi_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit counts and max payload length per level for every pattern in ``search_patterns``."""
    watchlist = load_table(spark, data_dir, "search_patterns")
    return scan_watchlist(load_entries(spark, data_dir), watchlist, STANDARD).hits


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per payload and add each row's sort position by byte order and by length."""
    return ordering.with_key_positions(
        matches.payload_counts(load_entries(spark, data_dir)), "payload"
    )


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and hits per level and template, masking tokens that are not purely ASCII letters."""
    return templates.message_templates(load_entries(spark, data_dir))
