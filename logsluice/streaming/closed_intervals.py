"""Append-only window counts of matching errors, published once and never updated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, struct, when

from logsluice.functions import clock, patterns, tokens
from logsluice.operators.parsing import with_entry_fields
from logsluice.operators.trends import window_start
from logsluice.settings import MINUTE_MS, Settings
from logsluice.sinks.stored_table import AppendTable, KeyedTable
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize
from logsluice.streaming.job import StreamJob

# One row per late hit and batch; ``n`` is the number of times the batch delivered it.
_LATE_SCHEMA = (
    "window_start TIMESTAMP_NTZ, file_id BIGINT, byte_offset BIGINT, "
    "collected_at TIMESTAMP_NTZ, line STRING, n BIGINT"
)
_MIN_TIMESTAMP = -(2**62)


class ClosedErrorIntervals(StreamJob):
    """Publish each tumbling window's ERROR hit count ``grace_minutes`` after it ends; store late hits separately.

    Windows close on collection time: a window closes once any line has been collected after its deadline.
    A watermark would track event time instead, so one host whose clock runs ahead would close the
    windows for all hosts, and late lines would be dropped rather than written to ``late_hits``.

    Files should arrive in collection order. A hit that was collected on time but arrives after
    its window has closed is also treated as late, so every hit is still counted exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        *,
        window_minutes: int = 5,
        grace_minutes: int = 10,
    ) -> None:
        super().__init__(spark, folder, settings)
        self._width_ms = clock.window_width_ms(window_minutes)
        self._lifetime_ms = self._width_ms + grace_minutes * MINUTE_MS
        self.published = AppendTable(
            spark, f"{folder}/published", "window_start TIMESTAMP_NTZ, n BIGINT"
        )
        self.late_hits = AppendTable(spark, f"{folder}/late_hits", _LATE_SCHEMA)
        # Counts for open windows. The table's note holds the latest collection time seen, in milliseconds.
        self._open = KeyedTable(
            spark, f"{folder}/open", "window_ms BIGINT, n BIGINT", ["window_ms"]
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        is_hit = (
            patterns.is_error_hit(self.settings.pattern)
            & tokens.is_entry()
            & isnotnull("log_date")
        )
        window = clock.floor_to_window(clock.dated_time(), self._width_ms).alias(
            "window_ms"
        )
        hit = when(is_hit, struct(window, *POSITION_COLUMNS, "line"))
        return with_entry_fields(lines).select("collected_at", hit.alias("hit"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batches use even step numbers, so close_all can commit an odd step after any batch.
        step = 2 * batch_id
        if self._open.has_step(step):
            return
        # Non-matching lines collapse into one row, which is only used for its collection time.
        batch_hits = materialize(
            batch_df.groupBy("hit")
            .agg(
                F.max("collected_at").alias("collected_at"),
                count("collected_at").alias("n"),
            )
            .select("hit.*", "collected_at", "n")
        )
        collected_ms = clock.as_millis("collected_at", upward=True)
        previous_max_ms = self._now()
        is_late = greatest(collected_ms, lit(previous_max_ms)) > self._deadline()
        late_hits = batch_hits.filter(is_late).select(
            window_start(), *POSITION_COLUMNS, "collected_at", "line", "n"
        )
        self.late_hits.append(step, late_hits)

        on_time_hits = batch_hits.filter(~is_late).select("window_ms", "n")
        counts = (
            on_time_hits.unionByName(self._open.read())
            .groupBy("window_ms")
            .agg(F.sum("n").alias("n"))
        )
        self._advance(
            step,
            counts,
            batch_hits.agg(greatest(F.max(collected_ms), lit(previous_max_ms))).first()[
                0
            ],
        )

    def close_all(self) -> None:
        """Publish all remaining open windows. Call this after the stream has ended."""
        open_windows = self._open.read()
        last_deadline = open_windows.agg(F.max(self._deadline())).first()[0]
        if last_deadline is not None:
            self._advance(self._open.next_step(), open_windows, last_deadline + 1)

    def result(self) -> DataFrame:
        """Return ``n_published`` and ``n_late`` for each window with a published or late hit."""
        published = self.published.read().select(
            "window_start", col("n").alias("n_published")
        )
        late = self.late_hits.read().select("window_start", col("n").alias("n_late"))
        combined = published.unionByName(late, allowMissingColumns=True).fillna(0)
        return combined.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in ("n_published", "n_late"))
        )

    def _advance(self, step: int, counts: DataFrame, now_ms: int) -> None:
        is_expired = self._deadline() < now_ms
        self.published.append(
            step, counts.filter(is_expired).select(window_start(), "n")
        )
        self._open.replace(step, counts.filter(~is_expired), note=str(now_ms))

    def _now(self) -> int:
        return int(self._open.note() or _MIN_TIMESTAMP)

    def _deadline(self) -> Column:
        return col("window_ms") + self._lifetime_ms
