"""Resumable backfill of all four reports for every day."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from logsluice.jobs.modes import MODES, get_validated_mode
from logsluice.jobs.shared_scan import ReportSpec, write_reports
from logsluice.settings import Settings
from logsluice.sinks.report_files import read_report_folders
from logsluice.sources.filesystem import Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillRun:
    """The daily reports read back from storage, the folders this run wrote and the count of skipped undated rows."""

    reports: DataFrame
    written: list[str]
    n_undated: int


def backfill_daily_reports(
    lines: DataFrame, root: str, settings: Settings, days_per_scan: int = 31
) -> BackfillRun:
    """Write the four reports of each day to ``<root>/log_date=<day>/report_mode=<mode>``.

    A folder with a success marker is left untouched. One without was cut short: it is set aside under
    ``<root>/_unfinished`` for inspection and written anew. The missing reports of ``days_per_scan``
    days come from one scan, which is the most work that a stop can lose.
    """
    spark = lines.sparkSession
    modes = [get_validated_mode(spark, number, settings) for number in MODES]
    rows_per_day = dict(lines.groupBy("log_date").count().collect())
    n_undated = rows_per_day.pop(None, 0)
    if n_undated:
        logger.warning("%d rows have no log_date and are in no daily report", n_undated)

    specs = [
        ReportSpec(f"log_date={day}/report_mode={mode.number}", mode, settings, day)
        for day in sorted(rows_per_day)
        for mode in modes
    ]
    target = Folder(spark, root)
    finished = set(target.finished("log_date=*/report_mode=*"))
    pending = [spec for spec in specs if spec.name not in finished]
    unfinished_dir = f"_unfinished/{uuid4().hex}"
    for spec in pending:
        if target.exists(spec.name):
            target.adopt(target / spec.name, f"{unfinished_dir}/{spec.name}")

    batch_size = days_per_scan * len(modes)
    for offset in range(0, len(pending), batch_size):
        write_reports(lines, root, pending[offset : offset + batch_size])

    folders = [spec.folder for spec in specs]
    reports = read_report_folders(
        spark, root, folders, "log_date DATE, report_mode INT"
    )
    return BackfillRun(reports, [spec.name for spec in pending], n_undated)
