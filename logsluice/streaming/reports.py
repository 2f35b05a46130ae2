"""Streaming versions of the four numbered reports. As in a batch run, rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis, unix_millis

from logsluice.functions import clock
from logsluice.functions.rows import row_count
from logsluice.operators import levels
from logsluice.operators.filters import filter_error_hits
from logsluice.operators.parsing import with_event_time, parse_entries, parse_logs
from logsluice.settings import Settings
from logsluice.streaming.job import AggregateJob


class LevelDistribution(AggregateJob):
    """Count hits per level within the time range. Each batch overwrites the whole report."""

    output_mode = "complete"
    schema = "level STRING, n BIGINT"
    key = ("level",)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return levels.level_distribution(parse_entries(lines), self.settings)


class ErrorIntervals(AggregateJob):
    """Count ERROR hits per event-time interval, aligned to the start time. Late lines update past intervals.

    The state grows by one row per interval. ``final_after`` (e.g. ``'30 days'``) sets a watermark to bound it:
    an interval that far behind the latest hit keeps its stored count, and further lines for it are dropped.
    """

    schema = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, n BIGINT"
    key = ("window_start",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        *,
        final_after: str | None = None,
    ) -> None:
        super().__init__(spark, folder, settings)
        self._final_after = final_after

    def prepare(self, lines: DataFrame) -> DataFrame:
        hits = with_event_time(
            filter_error_hits(parse_entries(lines, ["ERROR"]), self.settings.pattern)
        )
        # Watermarks require a TIMESTAMP column, so treat wall-clock time as UTC here and convert back below.
        hits = hits.select(timestamp_millis("ts_ms").alias("logged_at"))
        if self._final_after:
            hits = hits.withWatermark("logged_at", self._final_after)
        width_ms = self.settings.interval_ms
        offset_ms = self.settings.start_ms % self.settings.interval_ms
        window = F.window(
            "logged_at",
            f"{width_ms} milliseconds",
            startTime=f"{offset_ms} milliseconds",
        )
        bounds = (
            clock.as_timestamp(unix_millis(f"window.{bound}")).alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return hits.groupBy(window).agg(row_count().alias("n")).select(*bounds, "n")


class LevelTokenCounts(AggregateJob):
    """Count log level tokens per host, grouping null hosts under ``unknown``."""

    schema = "host STRING, level STRING, n BIGINT"
    key = ("host", "level")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return levels.level_token_counts(
            lines.fillna({"host": levels.UNKNOWN}), by=["host"]
        )


class MaxPayloadLength(AggregateJob):
    """Track the length and file position of the longest matching payload per level."""

    schema = "level STRING, max_len BIGINT, file_id BIGINT, byte_offset BIGINT"
    key = ("level",)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return levels.longest_payload_position(parse_logs(lines), self.settings.pattern)
