"""Queries that run a streaming job over the ``log_lines`` files and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsluice.plans.inputs import load_lines
from logsluice.settings import STANDARD
from logsluice.sources.tables import POSITION_COLUMNS, table_path
from logsluice.sources.workspace import new_workspace_path
from logsluice.streaming import reports
from logsluice.streaming.alerts import ErrorAlerts
from logsluice.streaming.bursts import ErrorBursts
from logsluice.streaming.closed_intervals import ClosedErrorIntervals
from logsluice.streaming.escalations import WarningEscalations
from logsluice.streaming.ingest import IngestJob
from logsluice.streaming.job import read_line_stream
from logsluice.streaming.registry import InstanceRegistry
from logsluice.streaming.replay import replay_in_collection_order

# Size micro-batches at a few tasks per core, so stopping during a large backlog loses only minutes of work.
_BATCH_BYTES_PER_CORE = 512 * 1024**2


def stream_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the level distribution (mode 1) as files arrive."""
    job = reports.LevelDistribution(
        spark, new_workspace_path(spark, "live-level-distribution"), STANDARD
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERROR hits per date and interval, updating past intervals when late data arrives."""
    job = reports.ErrorIntervals(
        spark, new_workspace_path(spark, "live-error-intervals"), STANDARD
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_level_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update level token counts (mode 3) per host as files arrive."""
    job = reports.LevelTokenCounts(
        spark, new_workspace_path(spark, "live-level-tokens")
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_max_payload_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the longest matching payload per level and its source location as files arrive."""
    job = reports.MaxPayloadLength(
        spark, new_workspace_path(spark, "live-max-payload"), STANDARD
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated lines into the typed log table."""
    logs = IngestJob(spark, new_workspace_path(spark, "live-warehouse")).catch_up(
        _read_input_stream(spark, data_dir)
    )
    return logs.select(
        *POSITION_COLUMNS, "host", "log_date", "tod_ms", "level", "payload"
    )


def stream_closed_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ERROR hits per window, finalized ten minutes after the window ends, and hits that arrived too late."""
    job = ClosedErrorIntervals(
        spark, new_workspace_path(spark, "closed-intervals"), STANDARD
    )
    # Skip lines that cannot be hits: they would only close windows earlier, which has no effect on in-order replay.
    replay_in_collection_order(
        job, load_lines(spark, data_dir).filter(col("line").contains(" ERROR"))
    )
    job.close_all()
    return job.result()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each 15-minute sliding window in which a host logged five or more ERROR hits."""
    return ErrorAlerts(spark, new_workspace_path(spark, "alerts"), STANDARD).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's ERROR messages into bursts separated by gaps of more than five minutes."""
    return ErrorBursts(spark, new_workspace_path(spark, "bursts")).catch_up(
        _read_input_stream(spark, data_dir)
    )


def stream_warning_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings followed within ten minutes by an error with the same host and pattern instance."""
    job = WarningEscalations(spark, new_workspace_path(spark, "escalations"), STANDARD)
    return job.catch_up(_read_input_stream(spark, data_dir))


def stream_instance_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every pattern instance seen in errors, with its first-seen time and location."""
    job = InstanceRegistry(
        spark, new_workspace_path(spark, "instance-registry"), STANDARD
    )
    return job.catch_up(_read_input_stream(spark, data_dir))


def _read_input_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return read_line_stream(spark, _table_glob(data_dir), batch_bytes)


def _table_glob(data_dir: str) -> str:
    """Return a glob matching ``log_lines`` as a file or directory, since streaming sources reject single-file paths."""
    return table_path(data_dir, "{log_lines}")
