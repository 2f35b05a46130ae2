"""Sessionization of errors into bursts separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    make_dt_interval,
    when,
)

from logsluice.functions import clock
from logsluice.functions.rows import row_count
from logsluice.operators.parsing import with_event_time_for_known_hosts, parse_entries
from logsluice.settings import MINUTE_MS, Settings
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.workspace import materialize
from logsluice.streaming.job import StreamJob

_KEY_COLUMNS = ("host", "first_ts")
_SCHEMA = "host STRING, log_date DATE, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, n_errors BIGINT"


class ErrorBursts(StreamJob):
    """Sessionize each host's ERROR lines into bursts; a gap longer than ``gap_minutes`` starts a new burst.

    A late line may extend a stored burst or merge two. Spark's session windows could support that only by
    emitting every burst in every batch, so new errors are merged with nearby stored bursts instead.
    Stored bursts are split at midnight so a batch reads only its own date partitions; ``result`` merges them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        *,
        gap_minutes: int = 5,
    ) -> None:
        super().__init__(spark, folder, settings)
        self._gap_minutes = gap_minutes
        self._gap = make_dt_interval(mins=lit(gap_minutes))
        self._bursts = KeyedTable(
            spark, f"{folder}/bursts", _SCHEMA, _KEY_COLUMNS, partition=col("log_date")
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return with_event_time_for_known_hosts(parse_entries(lines, ["ERROR"])).select(
            "host", "log_date", "ts_ms"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._bursts.has_step(batch_id):
            return
        first_ts = col("first_ts")
        last_ts = col("last_ts")
        group_keys = ["host", "log_date"]
        # Errors in the same gap-sized time bucket always share a burst, so pre-aggregate per host and bucket.
        buckets = materialize(
            batch_df.groupBy(
                *group_keys,
                clock.floor_to_window("ts_ms", self._gap_minutes * MINUTE_MS).alias(
                    "cell"
                ),
            )
            .agg(
                clock.as_timestamp(F.min("ts_ms")).alias("first_ts"),
                clock.as_timestamp(F.max("ts_ms")).alias("last_ts"),
                row_count().alias("n_errors"),
            )
            .drop("cell")
        )
        stored_bursts = self._bursts.read(
            buckets.agg(collect_set("log_date")).first()[0]
        )
        since = (F.min(first_ts) - self._gap).alias("since")
        until = (F.max(last_ts) + self._gap).alias("until")
        nearby = stored_bursts.join(
            buckets.groupBy(*group_keys).agg(since, until), group_keys
        )
        nearby = nearby.filter(
            (last_ts >= col("since")) & (first_ts <= col("until"))
        ).select(*buckets.columns)
        segments = buckets.withColumn("stored", lit(False)).unionByName(
            nearby.withColumn("stored", lit(True))
        )

        burst_window = Window.partitionBy(*group_keys, "burst_start")
        # The first segment of each burst takes the merged totals; the other stored segments are deleted.
        merged = (
            self._with_burst_start(
                segments, Window.partitionBy(*group_keys).orderBy(first_ts, "stored")
            )
            .withColumns(
                {
                    "last_ts": F.max(last_ts).over(burst_window),
                    "n_errors": F.sum("n_errors").over(burst_window),
                }
            )
            .filter(col("opens") | (col("stored") & (first_ts != col("burst_start"))))
        )
        self._bursts.upsert(batch_id, merged, removed=~col("opens"))

    def result(self) -> DataFrame:
        segments = self._with_burst_start(
            self._bursts.read(), Window.partitionBy("host").orderBy("first_ts")
        )
        bursts = segments.groupBy("host", col("burst_start").alias("first_ts"))
        return bursts.agg(
            F.max("last_ts").alias("last_ts"), F.sum("n_errors").alias("n_errors")
        )

    def _with_burst_start(self, segments: DataFrame, window: WindowSpec) -> DataFrame:
        """Add ``opens`` (whether the segment starts a burst) and ``burst_start`` (its burst's start time)."""
        previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        segments = segments.withColumn(
            "opens", coalesce(col("first_ts") > previous_end + self._gap, lit(True))
        )
        return segments.withColumn(
            "burst_start", F.max(when(col("opens"), col("first_ts"))).over(window)
        )
