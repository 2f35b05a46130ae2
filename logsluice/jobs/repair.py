"""Repair missing or corrupt lines in the stored raw log by upserting refetched lines."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    md5,
    struct,
    when,
)

from logsluice.operators.blocks import deduplicate_lines
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

_SCHEMA = (
    "file_id BIGINT, byte_offset BIGINT, host STRING, log_date DATE, "
    "line STRING, read_at TIMESTAMP_NTZ, outcome STRING"
)


class RawLog:
    """The latest text and read timestamp for each file position, partitioned by ``log_date``.

    ``outcome`` is ``kept`` for an originally collected line, ``updated`` if a refetch replaced it, and
    ``inserted`` if it was only found by refetching. Refetched lines may have no date, so a small index
    maps each file to the dates it has lines in. Merges use this index for partition pruning.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, f"{path}/lines", _SCHEMA, POSITION_COLUMNS, partition=col("log_date")
        )
        self._file_days = KeyedTable(
            spark, f"{path}/file_days", "file_id BIGINT, day STRING", ["file_id", "day"]
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        return self._table.read(days)

    def revision(self) -> int:
        """Return the number of merges that have changed the log."""
        return self._table.next_step() - 1

    def revised_days(self) -> list[date]:
        """Return the dates for which the latest revision inserted a line or changed its text."""
        return [date.fromisoformat(day) for day in (self._table.note() or "").split()]

    def create(self, lines: DataFrame) -> None:
        """Store the collected lines, each once. Does nothing if the table exists already."""
        if not self._table.next_step():
            collected = lines.select(
                *POSITION_COLUMNS,
                "host",
                "log_date",
                "line",
                col("collected_at").alias("read_at"),
            )
            self._index(collected)
            self._table.replace(
                0, deduplicate_lines(collected).withColumn("outcome", lit("kept"))
            )

    def merge(self, refetched: DataFrame) -> None:
        """Upsert the latest version of each position, writing only changed rows in a single commit.

        Refetched rows with null text are ignored. Timestamp ties go to the originally collected line, or to
        the greatest text among refetched rows, so neither their order nor their batching matters. Existing
        lines keep their date, and inserted lines take the earliest date among their refetched rows.
        """
        latest_version = F.max(
            struct(col("fetched_at").alias("read_at"), "line", "host")
        ).alias("new")
        by_position = refetched.filter(isnotnull("line")).groupBy(*POSITION_COLUMNS)
        latest_rows = materialize(
            by_position.agg(latest_version, F.min("log_date").alias("first_date"))
        )
        days = (
            self._file_days.read()
            .join(latest_rows, "file_id", "left_semi")
            .agg(collect_set("day"))
            .first()[0]
        )
        # The text of originally collected lines is never a tiebreaker, so the join only needs its hash.
        text_cols = (
            when(col("outcome") != "kept", col("line")).alias("line"),
            md5("line").alias("digest"),
        )
        stored_version = struct("read_at", "outcome", "log_date", *text_cols)
        stored = self._table.read(days).select(
            *POSITION_COLUMNS, stored_version.alias("old")
        )

        new, old = col("new"), col("old")
        wins_tie = (new["read_at"] == old["read_at"]) & (new["line"] > old["line"])
        changes = materialize(
            latest_rows.join(stored, list(POSITION_COLUMNS), "left")
            .filter(old.isNull() | (new["read_at"] > old["read_at"]) | wins_tie)
            .select(
                *POSITION_COLUMNS,
                "new.*",
                when(old.isNull(), col("first_date"))
                .otherwise(old["log_date"])
                .alias("log_date"),
                when(old["outcome"] != "inserted", "updated")
                .otherwise("inserted")
                .alias("outcome"),
                (~md5(new["line"]).eqNullSafe(old["digest"])).alias("has_new_text"),
            )
        )
        if not changes.isEmpty():
            revised_dates = (
                changes.filter("has_new_text").agg(collect_set("log_date")).first()[0]
            )
            self._index(changes)
            self._table.upsert(
                self._table.next_step(),
                changes,
                note=" ".join(map(str, sorted(revised_dates))),
            )

    def _index(self, df: DataFrame) -> None:
        """Update the file-to-date index before writing rows. If that write fails, the extra entries are harmless."""
        day = coalesce(col("log_date").cast("string"), lit(str(None))).alias("day")
        self._file_days.upsert(
            self._file_days.next_step(), df.select("file_id", day).distinct()
        )
