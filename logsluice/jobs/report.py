"""Entry point for computing a single report from log files and writing it to a folder."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from logsluice.jobs.modes import get_validated_mode
from logsluice.operators.ordering import get_sort_columns
from logsluice.operators.parsing import assert_valid_lines, with_entry_fields
from logsluice.settings import Settings
from logsluice.sinks.report_files import read_report, write_report
from logsluice.sources.filesystem import Folder
from logsluice.sources.text_logs import read_logs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRun:
    """A completed report, read back from its folder, and the number of invalid lines dropped.

    ``n_dropped`` is an observed metric, so it can overcount if Spark recomputes part of the input after
    losing an executor. The report itself is always exact.
    """

    report: DataFrame
    n_dropped: int


def run_report(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    mode: int,
    settings: Settings = Settings(),
    *,
    strict: bool = False,
) -> ReportRun:
    """Compute report ``mode`` over a log file, folder or glob and write it to a new folder.

    Args:
        mode: 1 for hits per level in the time range, 2 for ERROR hits per interval, 3 for level token
            counts, 4 for the maximum hit payload length per level.
        strict: Fail on the first line that is invalid for the mode, instead of dropping and counting it.

    Raises:
        SettingError: The mode is unknown or a required setting is invalid.
        FileExistsError: ``output_path`` already exists.
    """
    report_mode = get_validated_mode(spark, mode, settings)
    lines = valid_lines = read_logs(spark, input_path)
    observation = Observation() if report_mode.usable and not strict else None
    if observation:
        flagged = lines.select("line", report_mode.usable().alias("usable"))
        valid_lines = flagged.observe(
            observation, count_if(~col("usable")).alias("n")
        ).filter("usable")
    elif report_mode.usable:
        valid_lines = assert_valid_lines(lines, report_mode.usable())

    report = report_mode.compute(with_entry_fields(valid_lines), settings)
    sort_columns = get_sort_columns(report.columns[0], report_mode.key_order)
    write_report(
        report,
        output_path,
        report_mode.separator,
        order=sort_columns,
        num_files=settings.num_files,
    )

    if observation is None:
        n_dropped = 0
    elif Folder(spark, output_path).holds_data():
        n_dropped = observation.get["n"]
    else:
        # Spark discards an empty stage along with its observed metrics, so count directly.
        n_dropped = lines.filter(~report_mode.usable()).count()
    if n_dropped:
        logger.warning("mode %d dropped %d unusable lines", mode, n_dropped)
    return ReportRun(
        read_report(spark, output_path, report.schema, report_mode.separator), n_dropped
    )
