"""A registry of the instances seen in errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, xxhash64

from logsluice.functions import clock, patterns
from logsluice.operators.filters import filter_pattern
from logsluice.operators.parsing import with_event_time_for_known_hosts, parse_entries
from logsluice.settings import Settings
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.streaming.ingest import DeliveryDeduplicator
from logsluice.streaming.job import StreamJob

_SCHEMA = "instance STRING, n BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, first_host STRING"
_HIT_COLUMNS = "host STRING, ts_ms BIGINT, instances ARRAY<STRING>"
_NUM_PARTITIONS = 16


class InstanceRegistry(StreamJob):
    """Track the count, first and last timestamps, and first host of each instance in ERROR lines.

    Duplicate deliveries count once, and arrival order does not matter. Each batch writes only its own partial
    aggregates per instance and never reads the registry; they are merged on read and during compaction.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, folder, settings)
        self._deliveries = DeliveryDeduplicator(
            spark, f"{folder}/delivered", _HIT_COLUMNS
        )
        self._summary = [
            F.sum("n").alias("n"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min(struct("first_ts", "first_host"))["first_host"].alias("first_host"),
        ]
        bucket = pmod(xxhash64("instance"), lit(_NUM_PARTITIONS))
        self._registry = KeyedTable(
            spark,
            f"{folder}/registry",
            _SCHEMA,
            ["instance"],
            partition=bucket,
            combine=self._summary,
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        hits = with_event_time_for_known_hosts(
            filter_pattern(parse_entries(lines, ["ERROR"]), self.settings.pattern)
        )
        instances = patterns.extract_matches(self.settings.pattern).alias("instances")
        return hits.select(
            *POSITION_COLUMNS, "log_date", "collected_at", "host", "ts_ms", instances
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._registry.has_step(batch_id):
            return
        event_time = clock.as_timestamp("ts_ms")
        occurrences = self._deliveries.first_in(batch_df, batch_id).select(
            explode("instances").alias("instance"),
            lit(1).alias("n"),
            event_time.alias("first_ts"),
            event_time.alias("last_ts"),
            col("host").alias("first_host"),
        )
        self._registry.upsert(
            batch_id, occurrences.groupBy("instance").agg(*self._summary)
        )

    def result(self) -> DataFrame:
        return self._registry.read()
