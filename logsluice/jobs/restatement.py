"""Restate the published daily reports after the raw log has been repaired."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from logsluice.jobs.backfill import backfill_daily_reports
from logsluice.jobs.modes import MODES
from logsluice.jobs.repair import RawLog
from logsluice.settings import Settings
from logsluice.sinks.report_files import read_report_folders
from logsluice.sinks.stored_table import AppendTable
from logsluice.sources.filesystem import Folder

_METRIC_KEY = ["log_date", "report_mode", "report_key"]
_CORRECTIONS_SCHEMA = (
    "revision INT, log_date DATE, report_mode INT, report_key STRING, "
    "old_value BIGINT, new_value BIGINT, status STRING"
)


class DailyReports:
    """Manages a raw log, its four daily reports and the ``corrections`` table that records changes to them.

    Reports are stored in ``<root>/reports/revision=<n>/log_date=<day>/report_mode=<mode>``. Revision 0 covers all
    days, and each repair adds a revision with only the affected days. Reads use the highest committed revision of
    each report, so a report is replaced atomically and previously published versions are retained.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        self._reports = Folder(spark, f"{root}/reports")
        self._settings = settings
        self.raw_log = RawLog(spark, f"{root}/raw")
        self.corrections = AppendTable(
            spark, f"{root}/corrections", _CORRECTIONS_SCHEMA
        )

    def publish(self, lines_df: DataFrame) -> None:
        """Store the lines and write the reports for every day, skipping work that is already complete."""
        self.raw_log.create(lines_df)
        self._catch_up()

    def restate(self, refetched_df: DataFrame) -> None:
        """Merge refetched lines into the log, rebuild reports for days whose text changed, and record corrections."""
        self._catch_up()
        self.raw_log.merge(refetched_df)
        self._catch_up()

    def figures(
        self, revision: int | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the report metrics as of ``revision`` (latest by default), optionally filtered to ``days``."""
        date_partitions = None if days is None else {f"log_date={day}" for day in days}
        committed = [
            name.split("/")
            for name in self._reports.finished("revision=*/log_date=*/report_mode=*")
        ]
        latest_folders = {
            (day, mode): MODES[_parse_partition_value(mode)].folder(
                f"{rev}/{day}/{mode}"
            )
            for rev, day, mode in sorted(
                committed, key=lambda parts: _parse_partition_value(parts[0])
            )
            if (revision is None or _parse_partition_value(rev) <= revision)
            and (date_partitions is None or day in date_partitions)
        }
        partition_schema = "revision INT, log_date DATE, report_mode INT"
        metrics_df = read_report_folders(
            self._reports.spark,
            self._reports.path,
            list(latest_folders.values()),
            partition_schema,
        )
        return metrics_df.drop("revision")

    def compared_with(
        self, revision: int, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return each metric's ``old_value`` as of ``revision``, current ``new_value`` and change ``status``."""
        old_df = self.figures(revision, days).withColumnRenamed(
            "report_value", "old_value"
        )
        new_df = self.figures(None, days).withColumnRenamed("report_value", "new_value")
        status = (
            when(isnull("old_value"), "added")
            .when(isnull("new_value"), "removed")
            .when(col("old_value") == col("new_value"), "same")
            .otherwise("changed")
        )
        return old_df.join(new_df, _METRIC_KEY, "full").withColumn("status", status)

    def _catch_up(self) -> None:
        """Backfill reports for the log's current revision. Corrections are written last and mark it as complete."""
        revision = self.raw_log.revision()
        if revision < 0 or self.corrections.has_step(revision):
            return
        revised_days = self.raw_log.revised_days()
        lines_df = self.raw_log.read(revised_days if revision else None)
        backfill_daily_reports(
            lines_df, self._reports / f"revision={revision}", self._settings
        )
        changed_df = self.compared_with(revision - 1, revised_days).filter(
            col("status") != "same"
        )
        self.corrections.append(
            revision, changed_df.select(lit(revision).alias("revision"), "*")
        )


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
