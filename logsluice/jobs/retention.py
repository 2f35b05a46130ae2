"""Retain raw log lines for a limited period and their summaries indefinitely."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from logsluice.functions import patterns, tokens
from logsluice.functions.rows import evaluate_once, row_count
from logsluice.settings import DEFAULT_PATTERN, SettingError
from logsluice.sinks.line_store import LineStore
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.tables import SCHEMAS

_SUMMARY_SCHEMA = "log_day DATE, labels STRUCT<host STRING, level STRING>, n_lines BIGINT, n_hits BIGINT, max_len BIGINT"


class TieredLog:
    """Stores recent days as raw lines in ``<root>/lines`` and expired days as summaries in ``<root>/summaries``.

    A line's day is its ``log_date``, falling back to its collection date. Summaries are committed atomically with
    the retention cutoff. Lines before the cutoff are ignored from that commit on and deleted only afterwards, so
    an interrupted run neither loses nor double-counts lines. As in any ``DayTable``, lines written by an earlier
    run are moved to ``lines/_superseded`` instead of being deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN
    ) -> None:
        self._pattern = pattern
        self._summaries = KeyedTable(
            spark, f"{root}/summaries", _SUMMARY_SCHEMA, ["log_day", "labels"]
        )
        self.lines = LineStore(spark, f"{root}/lines", SCHEMAS["log_lines"])

    def first_kept_day(self) -> date:
        """Return the retention cutoff. All earlier days have expired."""
        return date.fromisoformat(self._summaries.note() or str(date.min))

    def store(self, lines_df: DataFrame) -> None:
        """Insert lines that are not yet stored. Lines for expired days are skipped, as they cannot be deduplicated."""
        dated_df = lines_df.withColumn(
            "log_date", coalesce("log_date", col("collected_at").cast("date"))
        )
        self.lines.insert_missing(
            dated_df.filter(col("log_date") >= str(self.first_kept_day()))
        )
        self.lines.compact()

    def expire(self, run_date: date, keep_days: int) -> list[date]:
        """Replace days older than ``keep_days`` with summaries and return the newly summarised days."""
        if keep_days < 0:
            raise SettingError(f"keep_days must not be negative, not {keep_days}")
        previous_cutoff = self.first_kept_day()
        cutoff = max(previous_cutoff, run_date - timedelta(keep_days))
        expired_days = [day for day in self.lines.days() if day < cutoff]
        if pending_days := [day for day in expired_days if day >= previous_cutoff]:
            self._summaries.upsert(
                self._summaries.next_step(),
                self._summarise(pending_days),
                note=str(cutoff),
            )
        self.lines.drop(expired_days)
        return pending_days

    def level_counts(self) -> DataFrame:
        """Return the ``tier``, line count, hit count and max hit payload length per ``log_day``, host and level."""
        cutoff = self.first_kept_day()
        raw_df = self._summarise(
            [day for day in self.lines.days() if day >= cutoff]
        ).withColumn("tier", lit("raw"))
        combined_df = raw_df.unionByName(
            self._summaries.read().withColumn("tier", lit("summary"))
        )
        return combined_df.select(
            "log_day", "labels.*", "tier", "n_lines", "n_hits", "max_len"
        )

    def _summarise(self, days: list[date]) -> DataFrame:
        level = when(tokens.is_entry(), tokens.entry_level())
        lines_df = self.lines.read(days).select(
            "log_date", "host", "line", evaluate_once(level=level)
        )
        is_hit = isnotnull("level") & patterns.is_hit(self._pattern, tokens.payload())
        lengths_df = lines_df.select(
            "*",
            evaluate_once(
                hit_length=when(is_hit, tokens.utf16_length(tokens.payload()))
            ),
        )
        return lengths_df.groupBy(
            col("log_date").alias("log_day"), struct("host", "level").alias("labels")
        ).agg(
            row_count().alias("n_lines"),
            count("hit_length").alias("n_hits"),
            F.max("hit_length").alias("max_len"),
        )
