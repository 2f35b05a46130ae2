"""Merge archived reports from earlier runs into one report per mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    contains,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    when,
)

from logsluice.functions.rows import row_count
from logsluice.jobs.modes import MAX_PAYLOAD_LENGTH, MODES
from logsluice.sinks.report_files import write_report_folders
from logsluice.sources.workspace import materialize


@dataclass(frozen=True)
class ArchiveMergeResult:
    """The merged rows for all modes and the quarantined report lines."""

    merged: DataFrame
    rejected: DataFrame


def get_latest_runs(archive: DataFrame) -> DataFrame:
    """Return the latest finished run per host, date and known mode, breaking ties by highest ``run_id``."""
    finished = archive.filter(
        isnotnull("finished_at") & col("report_mode").isin(*MODES)
    )
    latest = F.max(struct("finished_at", "run_id", "report_lines")).alias("run")
    runs = finished.groupBy("host", "log_date", "report_mode").agg(latest)
    return runs.select("run.run_id", "report_mode", "run.report_lines")


def parse_report_lines(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per ``report_line``, with its key and value or a ``reject_reason``.

    Archived keys are unquoted and may contain the separator, so lines are split on its last occurrence.
    """
    separator = coalesce(
        *(
            when(col("report_mode") == number, mode.separator)
            for number, mode in MODES.items()
        )
    )
    line = col("report_line")
    raw_value = call_function("substring_index", line, separator, lit(-1))
    reason = (
        when(line.isNull(), "null_line")
        .when(~contains(line, separator), "no_separator")
        .when(~raw_value.rlike(r"^[0-9]{1,10}\z"), "bad_number")
    )
    return runs.select(
        "run_id", "report_mode", explode("report_lines").alias("report_line")
    ).withColumns(
        {
            "reject_reason": reason,
            "report_key": left(line, length(line) - length(raw_value) - 1),
            "report_value": raw_value.try_cast("long"),
        }
    )


def merge_archived_reports(
    archive: DataFrame, root: str, num_files: int = 1
) -> ArchiveMergeResult:
    """Write the merged reports to ``<root>/reports/report_mode=<mode>``, bad lines to ``<root>/quarantine``.

    Unfinished and superseded runs are left out. Counts are added up, and of lengths the greatest stays.
    """
    report_lines = parse_report_lines(materialize(get_latest_runs(archive)))
    rejected = report_lines.filter(isnotnull("reject_reason")).drop(
        "report_key", "report_value"
    )
    rejected.write.parquet(f"{root}/quarantine")

    is_length_mode = col("report_mode") == MAX_PAYLOAD_LENGTH.number
    value = when(is_length_mode, F.max("report_value")).otherwise(F.sum("report_value"))
    merged = materialize(
        report_lines.filter(isnull("reject_reason"))
        .groupBy("report_mode", "report_key")
        .agg(value.alias("report_value"), row_count().alias("n_lines"))
    )
    folders = {
        number: mode.folder(f"report_mode={number}", num_files)
        for number, mode in MODES.items()
    }
    write_report_folders(
        merged.withColumnRenamed("report_mode", "slot"), f"{root}/reports", folders
    )
    return ArchiveMergeResult(
        merged,
        archive.sparkSession.read.schema(rejected.schema).parquet(f"{root}/quarantine"),
    )
