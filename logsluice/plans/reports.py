"""Queries that write report directories and return the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.jobs import archive, backfill, modes, report
from logsluice.jobs.requests import run_requests
from logsluice.operators import intervals, matches
from logsluice.plans.inputs import (
    load_entries,
    load_entries_with_time_prefilter,
    load_errors,
    load_lines,
)
from logsluice.settings import STANDARD
from logsluice.sinks.report_files import read_report, read_report_layout, write_report
from logsluice.sources.filesystem import Folder
from logsluice.sources.tables import load_table
from logsluice.sources.text_logs import write_logs
from logsluice.sources.workspace import new_workspace_path


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mode 1 report on text files: hits per level within the time range."""
    return _report_from_text_files(spark, data_dir, modes.LEVEL_DISTRIBUTION)


def error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mode 2 report on text files: ERROR hits per interval, using the legacy labels."""
    return _report_from_text_files(spark, data_dir, modes.ERROR_INTERVALS)


def level_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mode 3 report on text files: occurrence counts for each level token."""
    return _report_from_text_files(spark, data_dir, modes.LEVEL_TOKEN_COUNTS)


def max_payload_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mode 4 report on text files: maximum matching payload length per level."""
    return _report_from_text_files(spark, data_dir, modes.MAX_PAYLOAD_LENGTH)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every report in ``report_requests``, each with its own settings and output directory."""
    requests = load_table(spark, data_dir, "report_requests")
    return run_requests(
        load_lines(spark, data_dir), requests, new_workspace_path(spark, "requests")
    ).reports


def backfill_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four reports for every day of logs."""
    output_root = new_workspace_path(spark, "daily-reports")
    return backfill.backfill_daily_reports(
        load_lines(spark, data_dir), output_root, STANDARD
    ).reports


def merge_archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate archived reports from earlier runs and merge them into one report per mode."""
    runs = load_table(spark, data_dir, "report_archive")
    return archive.merge_archived_reports(
        runs, new_workspace_path(spark, "merged-archive")
    ).merged


def top_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time-of-day intervals ranked by ERROR hits in descending order."""
    return _written(
        intervals.top_error_intervals(load_errors(spark, data_dir), STANDARD), "place"
    )


def level_distribution_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pivot table of hit counts with one row per interval in the time range and one column per level."""
    pivoted = intervals.level_distribution_sheet(
        load_entries_with_time_prefilter(spark, data_dir), STANDARD
    )
    return _written(pivoted, "bucket")


def write_report_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hit counts per payload to eight sorted files and return each row with its output location."""
    counts = matches.payload_counts(load_entries(spark, data_dir))
    path = new_workspace_path(spark, "report")
    write_report(counts, path, num_files=8)
    return read_report_layout(spark, path, counts.schema)


def _report_from_text_files(
    spark: SparkSession, data_dir: str, mode: modes.ReportMode
) -> DataFrame:
    """Stage the log lines as temporary text files and run the report entry point on them."""
    folder = Folder(spark, new_workspace_path(spark, f"mode-{mode.number}"))
    with folder.staging() as staging:
        write_logs(load_lines(spark, data_dir), staging / "logs")
        return report.run_report(
            spark, staging / "logs", folder / "report", mode.number, STANDARD
        ).report


def _written(df: DataFrame, order: str) -> DataFrame:
    path = new_workspace_path(df.sparkSession, "report")
    write_report(df, path, order=[order])
    return read_report(df.sparkSession, path, df.schema)
