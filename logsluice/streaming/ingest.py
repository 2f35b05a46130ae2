"""Streaming ingestion and deduplication of redelivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logsluice.jobs.ingest import LogWarehouse
from logsluice.settings import Settings
from logsluice.sinks.line_store import LineStore
from logsluice.streaming.job import StreamJob


class IngestJob(StreamJob):
    """Load each incoming line into a ``LogWarehouse`` exactly once, however late its duplicates arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, folder, settings)
        self.warehouse = LogWarehouse(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.ingest(batch_df)

    def result(self) -> DataFrame:
        return self.warehouse.logs.read()


class DeliveryDeduplicator:
    """Deduplicate lines across batches by recording which batch first delivered each line.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire ``dropDuplicates`` state.
    Delivered lines are stored in a table at ``path`` instead, and each batch reads only the range around its
    own collection times. ``extra_schema`` is the DDL for columns other than position, date and collection time.
    """

    def __init__(self, spark: SparkSession, path: str, extra_schema: str) -> None:
        base_schema = "file_id BIGINT, byte_offset BIGINT, log_date DATE, collected_at TIMESTAMP_NTZ, batch_id BIGINT"
        self._lines = LineStore(spark, path, f"{base_schema}, {extra_schema}")

    def first_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the deduplicated lines first seen in this batch. A retry returns the same rows."""
        self._lines.compact()
        stored_lines = self._lines.insert_missing(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        return stored_lines.filter(col("batch_id") == batch_id).select(
            *batch_df.columns
        )
