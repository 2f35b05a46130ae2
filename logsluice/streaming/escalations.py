"""Streaming detection of warnings that escalate to errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logsluice.operators.nearest import escalation_events, warning_escalations
from logsluice.operators.parsing import parse_entries
from logsluice.settings import MINUTE_MS, Settings
from logsluice.sinks.day_table import DayTable
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize
from logsluice.streaming.job import StreamJob

_EVENT_SCHEMA = "file_id BIGINT, byte_offset BIGINT, log_date DATE, host STRING, instance STRING, level STRING, ts_ms BIGINT"
_SCHEMA = "file_id BIGINT, byte_offset BIGINT, log_date DATE, instance STRING, delay_ms BIGINT"


class WarningEscalations(StreamJob):
    """Find warnings followed within ``within_minutes`` by an error with the same host and instance.

    Either event may arrive first and the other arbitrarily late, so both are persisted. A batch is matched
    only against stored events with the same host and instance that are close in time. A warning's
    delay can only decrease as more errors arrive, so the upsert is idempotent under duplicates and retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        *,
        within_minutes: int = 10,
    ) -> None:
        super().__init__(spark, folder, settings)
        self._within_minutes = within_minutes
        self._events = DayTable(spark, f"{folder}/events", _EVENT_SCHEMA)
        self._escalations = KeyedTable(
            spark,
            f"{folder}/escalations",
            _SCHEMA,
            (*POSITION_COLUMNS, "log_date", "instance"),
            partition=col("log_date"),
            combine=[F.min("delay_ms").alias("delay_ms")],
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        events = escalation_events(
            parse_entries(lines, ["WARN", "ERROR"]), self.settings.pattern
        )
        return events.select(
            *POSITION_COLUMNS, "log_date", "host", "instance", "level", "ts_ms"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._escalations.has_step(batch_id):
            return
        batch_events = materialize(batch_df.distinct())
        events = batch_events
        if not self._events.is_empty():
            stored_events = self._events.read_near(
                batch_events, ["host", "instance"], self._within_minutes * MINUTE_MS
            )
            events = batch_events.unionByName(stored_events)
        self._events.append(batch_events)
        self._escalations.upsert(
            batch_id, warning_escalations(events, self._within_minutes)
        )
        self._events.compact()

    def result(self) -> DataFrame:
        return self._escalations.read().drop("log_date")
