"""Queries that analyze errors over time and across hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators import backtest, diagnosis, faults, incidents, nearest, trends
from logsluice.plans.inputs import load_entries, load_errors, load_lines
from logsluice.sources.tables import load_table


def error_intervals_multi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERROR hits in calendar windows of 1, 5, 15 and 60 minutes."""
    return trends.error_intervals_multi_width(load_errors(spark, data_dir))


def top_error_intervals_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's top three five-minute windows by ERROR hits."""
    return trends.top_error_intervals_per_host(load_errors(spark, data_dir))


def rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's ERROR rate over the trailing hour, at five-minute intervals."""
    return trends.rolling_error_rate(load_entries(spark, data_dir))


def daily_error_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in ERROR hits per host."""
    return trends.daily_error_change(load_entries(spark, data_dir))


def error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive five-minute windows in which a host logged ERROR hits."""
    return trends.error_streaks(load_errors(spark, data_dir))


def clipped_error_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's baseline hourly ERROR count, excluding outage hours by sigma clipping."""
    return trends.clipped_error_baseline(load_entries(spark, data_dir))


def last_warning_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest warning on the same host in the ten minutes before each ERROR hit."""
    return nearest.last_warning_before_error(
        load_entries(spark, data_dir, ["WARN", "ERROR"])
    )


def level_distribution_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and hits per level on the affected host during each incident."""
    tickets = load_table(spark, data_dir, "incidents")
    return incidents.level_distribution_per_incident(
        load_lines(spark, data_dir), tickets
    )


def error_instance_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pattern instances into connected components (families) by their co-occurrence in errors."""
    return faults.error_instance_families(load_errors(spark, data_dir))


def error_origin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts as likely origins of cascading errors."""
    return faults.error_origin_rank(load_errors(spark, data_dir))


def unticketed_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of ERROR hits with no matching incident ticket."""
    return incidents.unticketed_error_streaks(
        load_errors(spark, data_dir), load_table(spark, data_dir, "incidents")
    )


def backtest_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every possible alert threshold, reporting false positives, detected incidents and time to detect."""
    return backtest.backtest_error_alerts(
        load_errors(spark, data_dir), load_table(spark, data_dir, "incidents")
    )


def diagnose_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's most distinctive pattern instance and count the other hosts that logged it at the time."""
    entries = load_entries(spark, data_dir, ["WARN", "ERROR"])
    return diagnosis.diagnose_incidents(
        entries, load_table(spark, data_dir, "incidents")
    )
