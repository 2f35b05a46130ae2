"""Queries that load or maintain persisted log tables and return the stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logsluice.jobs import timeline
from logsluice.jobs.ingest import LogWarehouse
from logsluice.jobs.repair import RawLog
from logsluice.jobs.restatement import DailyReports
from logsluice.jobs.retention import TieredLog
from logsluice.jobs.totals import LevelTotals
from logsluice.operators import file_order
from logsluice.plans.inputs import load_entries, load_lines
from logsluice.settings import STANDARD
from logsluice.sources.tables import POSITION_COLUMNS, load_table, table_path
from logsluice.sources.workspace import new_workspace_path


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into the typed log and quarantine tables, and return a ledger accounting for every line."""
    warehouse = LogWarehouse(spark, new_workspace_path(spark, "warehouse"))
    # Infer the schema from the files, because ingestion validates it against the declared schema.
    warehouse.ingest(spark.read.parquet(table_path(data_dir, "log_lines")))
    return warehouse.ledger()


def upsert_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the totals per host and level for every collection day and return the stored totals."""
    totals = LevelTotals(spark, new_workspace_path(spark, "level-totals"), STANDARD)
    totals.merge(load_lines(spark, data_dir))
    return totals.read()


def upsert_refetched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched copies of missing or corrupt lines into the raw log and return the result."""
    raw_log = RawLog(spark, new_workspace_path(spark, "raw-log"))
    raw_log.create(load_lines(spark, data_dir))
    raw_log.merge(load_table(spark, data_dir, "refetched_lines"))
    return raw_log.read().select(*POSITION_COLUMNS, "line", "read_at", "outcome")


def gaps_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges still missing from each file after merging the refetched lines."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("log_lines", "refetched_lines", "log_files")
    )
    return file_order.gaps_after_repair(*tables)


def restate_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the daily reports with the refetched lines and return every metric before and after."""
    reports = DailyReports(
        spark, new_workspace_path(spark, "restated-reports"), STANDARD
    )
    reports.publish(load_lines(spark, data_dir))
    reports.restate(load_table(spark, data_dir, "refetched_lines"))
    return reports.compared_with(revision=0)


def expire_old_logs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 6, 18),
    keep_days: int = 100,
) -> DataFrame:
    """Replace expired days with summaries, then return lines, hits and max payload length per day, host and level."""
    tiered_log = TieredLog(spark, new_workspace_path(spark, "tiered-log"))
    tiered_log.store(load_lines(spark, data_dir))
    tiered_log.expire(run_date, keep_days)
    return tiered_log.level_counts()


def export_merged_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one time-ordered log per day across all hosts and return each line's position in it."""
    return timeline.export_merged_timeline(
        load_entries(spark, data_dir), new_workspace_path(spark, "timeline")
    )
