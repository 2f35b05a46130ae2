"""A Parquet table of log lines, deduplicated by position (file ID and byte offset) across deliveries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logsluice.operators.blocks import deduplicate_lines
from logsluice.sinks.day_table import DayTable
from logsluice.sources.tables import POSITION_COLUMNS


@dataclass(frozen=True)
class TimeBounds:
    """The log dates in a batch of lines, and a predicate for its ``collected_at`` range."""

    days: list[date | None]
    in_span: Column

    @classmethod
    def of(cls, lines_df: DataFrame) -> TimeBounds:
        daily_bounds = (
            lines_df.groupBy("log_date")
            .agg(F.min("collected_at"), F.max("collected_at"))
            .collect()
        )
        if not daily_bounds:
            return cls([], lit(False))
        days, min_times, max_times = zip(*daily_bounds)
        start, end = (
            lit(bound.isoformat()).cast("timestamp_ntz")
            for bound in (min(min_times), max(max_times))
        )
        return cls(list(days), col("collected_at").between(start, end))


class LineStore(DayTable):
    """A table that deduplicates against its own rows, so streaming writers need no per-line state.

    Duplicates share the same ``log_date`` and ``collected_at``, so a load scans only the affected
    partitions and the row groups that overlap its ``collected_at`` range. Loads are idempotent:
    retrying an interrupted load inserts only the missing rows.
    """

    def without_stored(self, df: DataFrame, bounds: TimeBounds) -> DataFrame:
        """Return the rows whose position is not yet stored. All rows of ``df`` must fall within ``bounds``."""
        return df.join(
            self._read_within(bounds).select(*POSITION_COLUMNS),
            list(POSITION_COLUMNS),
            "left_anti",
        )

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert rows with new positions and return the stored rows within the time bounds of ``df``."""
        if self.is_empty():
            self.append(deduplicate_lines(df))
            return self.read()
        bounds = TimeBounds.of(df)
        self.append(self.without_stored(deduplicate_lines(df), bounds))
        return self._read_within(bounds)

    def _read_within(self, bounds: TimeBounds) -> DataFrame:
        return self.read(bounds.days).filter(bounds.in_span)
