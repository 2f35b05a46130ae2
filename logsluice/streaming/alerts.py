"""Sliding-window alerts for hosts with a high rate of matching errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from logsluice.functions import clock, patterns
from logsluice.functions.rows import row_count
from logsluice.operators.parsing import with_event_time_for_known_hosts, parse_entries
from logsluice.settings import MINUTE_MS, SettingError, Settings
from logsluice.sinks.day_table import DayTable
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize
from logsluice.streaming.ingest import DeliveryDeduplicator
from logsluice.streaming.job import StreamJob

_COUNT_SCHEMA = "log_date DATE, host STRING, ts_ms BIGINT, n_error_hits BIGINT, n_lines BIGINT, batch_id BIGINT"
_SCHEMA = "host STRING, window_start TIMESTAMP_NTZ, n_error_hits BIGINT, n_lines BIGINT"


class ErrorAlerts(StreamJob):
    """Emit one alert per host and sliding window with at least ``min_hits`` ERROR hits.

    Late lines create or update alerts for past windows, and duplicate deliveries count once. Each batch
    persists its counts per host and slide interval, and re-aggregates only the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        *,
        min_hits: int = 5,
        window_minutes: int = 15,
        slide_minutes: int = 5,
    ) -> None:
        super().__init__(spark, folder, settings)
        self._slide_ms = clock.window_width_ms(slide_minutes)
        if window_minutes % slide_minutes:
            raise SettingError("window_minutes must be a multiple of slide_minutes")
        self._window_minutes = window_minutes
        self._min_hits = min_hits
        self._counts = DayTable(spark, f"{folder}/counts", _COUNT_SCHEMA)
        self._deliveries = DeliveryDeduplicator(
            spark,
            f"{folder}/delivered",
            "host STRING, ts_ms BIGINT, is_error_hit BOOLEAN",
        )
        window_date = col("window_start").cast("date")
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            _SCHEMA,
            ["host", "window_start"],
            partition=window_date,
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return with_event_time_for_known_hosts(parse_entries(lines)).select(
            *POSITION_COLUMNS,
            "log_date",
            "collected_at",
            "host",
            clock.floor_to_window("ts_ms", self._slide_ms).alias("ts_ms"),
            patterns.is_error_hit(self.settings.pattern).alias("is_error_hit"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._alerts.has_step(batch_id):
            return
        batch_counts = materialize(
            self._deliveries.first_in(batch_df, batch_id)
            .groupBy("log_date", "host", "ts_ms")
            .agg(
                count_if("is_error_hit").alias("n_error_hits"),
                row_count().alias("n_lines"),
            )
            .withColumn("batch_id", lit(batch_id).cast("long"))
        )
        counts = batch_counts
        if not self._counts.is_empty():
            stored_counts = self._counts.read_near(
                batch_counts, ["host"], self._window_minutes * MINUTE_MS
            )
            # Deduplicate, because a batch retried after a restart appends the same rows again.
            counts = batch_counts.unionByName(stored_counts).distinct()
        self._counts.append(batch_counts)

        window = F.window(
            clock.as_timestamp("ts_ms"),
            f"{self._window_minutes} minutes",
            f"{self._slide_ms} milliseconds",
        )
        updated_alerts = (
            counts.groupBy("host", window)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_error_hits", "n_lines")),
                F.max("batch_id").alias("last"),
            )
            .filter((col("n_error_hits") >= self._min_hits) & (col("last") == batch_id))
        )
        self._alerts.upsert(
            batch_id, updated_alerts.withColumn("window_start", col("window.start"))
        )
        self._counts.compact()

    def result(self) -> DataFrame:
        return self._alerts.read()
