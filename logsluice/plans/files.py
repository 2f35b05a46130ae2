"""Queries on line order within log files, and on delivery completeness and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators import delivery, file_order, multiline
from logsluice.plans.inputs import load_entries, load_lines
from logsluice.settings import STANDARD
from logsluice.sources.tables import load_table


def log_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first and last entry times, and whether they cover the configured time range."""
    return file_order.log_time_bounds(load_entries(spark, data_dir), STANDARD)


def assemble_multiline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble complete log entries, including stack traces and other continuation lines."""
    return multiline.assemble_multiline_entries(load_lines(spark, data_dir))


def exception_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERROR entries by thrown exception and root cause."""
    return multiline.exception_root_causes(load_lines(spark, data_dir))


def error_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERROR hit with two lines of context before and after it."""
    return file_order.error_context_lines(load_lines(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges that were never collected from each file in ``log_files``."""
    return file_order.collection_gaps(
        load_lines(spark, data_dir), load_table(spark, data_dir, "log_files")
    )


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log collection latency per host."""
    return delivery.late_lines_report(load_entries(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate deliveries inflate each host's line and hit counts."""
    return delivery.redelivery_report(load_entries(spark, data_dir))
