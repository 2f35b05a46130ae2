"""Shared source, checkpointing and query lifecycle for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsluice.functions.patterns import get_pattern_error
from logsluice.settings import SettingError, Settings
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.tables import SCHEMAS
from logsluice.sources.workspace import scratch_scope

STATE_PARTITIONS_OPTION = "spark.logsluice.statePartitions"

_DEFAULT_STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS_OPTION = "spark.sql.shuffle.partitions"


def read_line_stream(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from Parquet files in a folder or matching a glob, oldest file first."""
    # By default Spark skips a file that is moved in with a timestamp over a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS["log_lines"]).option(
        "maxFileAge", "36500d"
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for jobs that stream raw lines into tables stored under ``folder`` with the checkpoint.

    Restarting a job on the same folder resumes it. After an interruption Spark retries the last batch with
    the same rows and batch ID, so ``store`` must be idempotent: no rows may be lost or duplicated.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        if pattern_error := get_pattern_error(spark, settings.pattern):
            raise SettingError(pattern_error)
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return lines

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``'1 minute'``), or ``availableNow`` if omitted."""
        writer = (
            self.prepare(lines)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy_up)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, lines: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the stored result."""
        query = self.start(lines)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _store_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)


class AggregateJob(StreamJob):
    """Base class for jobs that upsert the changed rows of a streaming aggregation.

    Arbitrarily late lines are counted, so there is no watermark by default. The state holds one row per
    result row, and tasks pre-aggregate their lines before updating it. The number of state partitions is
    ``spark.logsluice.statePartitions`` (default 8) and cannot change after the first start.
    """

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", self.schema, self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_step(batch_id):
            # Spark commits a batch's state only when its rows are consumed, so consume a retried batch too.
            batch_df.write.format("noop").mode("append").save()
        elif self.output_mode == "complete":
            self.table.replace(batch_id, batch_df)
        else:
            self.table.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        with _override_state_partitions(self.spark):
            return super().start(lines, every)


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count to the state partition count.

    Every state partition writes files in every batch, and the count is fixed when the query starts.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_OPTION)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_OPTION,
        spark.conf.get(STATE_PARTITIONS_OPTION, str(_DEFAULT_STATE_PARTITIONS)),
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_OPTION, original_partitions)
