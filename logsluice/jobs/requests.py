"""Process a table of report requests."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from logsluice.jobs.modes import get_validated_mode
from logsluice.jobs.shared_scan import ReportSpec, write_reports
from logsluice.settings import SettingError, Settings
from logsluice.sinks.report_files import read_report_folders
from logsluice.sources.tables import iter_row_batches

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RequestsRun:
    """The reports read back from storage and the reason for each rejected ``request_id``."""

    reports: DataFrame
    refused: dict[int, str]


def run_requests(
    lines: DataFrame, requests: DataFrame, root: str, per_scan: int = 32
) -> RequestsRun:
    """Write each requested report to the new folder ``<root>/request_id=<id>/report_mode=<mode>``.

    A request is checked as ``run_report`` checks its arguments, and one that is refused does not hold
    up the others. Up to ``per_scan`` requests share one scan of the logs.
    """
    spark = lines.sparkSession
    folders, rejected = [], {}
    for batch in iter_row_batches(requests, per_scan):
        specs = []
        for request in batch:
            try:
                specs.append(_build_report_spec(spark, request))
            except SettingError as error:
                logger.warning("request %d is refused: %s", request.request_id, error)
                rejected[request.request_id] = str(error)
        write_reports(lines, root, specs)
        folders += [spec.folder for spec in specs]
    return RequestsRun(
        read_report_folders(spark, root, folders, "request_id BIGINT, report_mode INT"),
        rejected,
    )


def _build_report_spec(spark: SparkSession, request: Row) -> ReportSpec:
    raw_settings = {
        "pattern": request.regex,
        "interval_minutes": request.interval_minutes,
        "start": request.start_time,
        "end": request.end_time,
        "num_files": request.num_files,
    }
    settings = Settings.from_text(raw_settings, origin=f"request {request.request_id}")
    mode = get_validated_mode(spark, request.report_mode, settings)
    name = f"request_id={request.request_id}/report_mode={mode.number}"
    return ReportSpec(name, mode, settings, request.log_date)
