"""Running totals per host and level, updated incrementally by collection date."""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit, struct, zeroifnull

from logsluice.operators.levels import level_totals
from logsluice.operators.parsing import parse_entries
from logsluice.settings import Settings
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.workspace import materialize

_KEY = ["batch", "host", "level"]
_COUNTS = ("n_lines", "n_in_range")
_SCHEMA = "batch STRING, host STRING, level STRING, n_lines BIGINT, n_in_range BIGINT, max_len BIGINT"
_ALL_BATCHES = "all"


class LevelTotals:
    """A persisted table of line count, hits in the time range and max hit payload length per host and level.

    A batch is all lines collected on one calendar day, so a late-arriving line belongs to its arrival date.
    Per-batch metrics are committed atomically with the totals, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, _KEY, partition=col("batch"))
        self._settings = settings

    def read(self) -> DataFrame:
        return self._table.read([_ALL_BATCHES]).drop("batch")

    def applied_batches(self) -> list[date]:
        """Return the sorted collection dates included in the totals."""
        return sorted(self._completeness())

    def merge(
        self,
        lines_df: DataFrame,
        complete_before: date = date.min,
        days_per_step: int = 10,
    ) -> list[date]:
        """Merge the batches in ``lines_df`` that are new or have grown, in a single scan, and return their dates.

        An incomplete day may be merged repeatedly, each time with all its lines so far; only the delta is
        added. Days before ``complete_before`` are marked complete, and later merges skip reading them.
        """
        completeness = self._completeness()
        for start, end in _group_consecutive_days(
            sorted(day for day in completeness if completeness[day])
        ):
            lines_df = lines_df.filter(
                _collected_before(start) | ~_collected_before(end + timedelta(days=1))
            )
        entries_df = parse_entries(lines_df.filter(isnotnull("host")))
        entries_df = entries_df.withColumn("batch", col("collected_at").cast("date"))
        incoming_df = materialize(
            level_totals(entries_df, self._settings, by=["batch", "host"]).drop(
                "n_hits"
            )
        )

        days = _collect_batch_dates(incoming_df)
        updated_days = []
        for start in range(0, len(days), days_per_step):
            updated_days += self._apply(
                incoming_df,
                {
                    day: day < complete_before
                    for day in days[start : start + days_per_step]
                },
            )
        return updated_days

    def _apply(self, incoming_df: DataFrame, batches: dict[date, bool]) -> list[date]:
        """Upsert the metrics for ``batches`` and the running totals in a single commit."""
        applied_batches = self._completeness()
        new_df = incoming_df.filter(col("batch").isin(*batches)).withColumn(
            "batch", col("batch").cast("string")
        )
        old_df = self._table.read(batches).select(*_KEY, struct(*_COUNTS).alias("old"))
        changed_df = materialize(
            new_df.join(old_df, _KEY, "left").filter(
                col("n_lines") > zeroifnull("old.n_lines")
            )
        )
        updated_days = _collect_batch_dates(changed_df)
        if updated_days or applied_batches | batches != applied_batches:
            delta_df = changed_df.withColumns(
                {name: col(name) - zeroifnull(f"old.{name}") for name in _COUNTS}
            )
            delta_df = delta_df.withColumn("batch", lit(_ALL_BATCHES)).drop("old")
            totals_df = (
                self._table.read([_ALL_BATCHES])
                .join(delta_df, _KEY, "left_semi")
                .unionByName(delta_df)
            )
            agg_exprs = [
                *(F.sum(name).alias(name) for name in _COUNTS),
                F.max("max_len").alias("max_len"),
            ]
            updates_df = (
                totals_df.groupBy(*_KEY)
                .agg(*agg_exprs)
                .unionByName(changed_df.drop("old"))
            )
            metadata = json.dumps(
                {
                    str(day): is_complete
                    for day, is_complete in (applied_batches | batches).items()
                }
            )
            self._table.upsert(self._table.next_step(), updates_df, note=metadata)
        return updated_days

    def _completeness(self) -> dict[date, bool]:
        """Map each applied batch date to whether it was marked complete."""
        return {
            date.fromisoformat(day): flag
            for day, flag in json.loads(self._table.note() or "{}").items()
        }


def _collect_batch_dates(df: DataFrame) -> list[date]:
    return sorted(df.agg(collect_set(col("batch").cast("date"))).first()[0])


def _collected_before(day: date) -> Column:
    """Return a predicate on the uncast timestamp, so Parquet predicate pushdown can skip complete days."""
    return col("collected_at") < lit(day).cast("timestamp_ntz")


def _group_consecutive_days(days: list[date]) -> list[tuple[date, date]]:
    """Return the first and last date of each run of consecutive days."""
    day_set, one_day = set(days), timedelta(days=1)
    start_dates = [day for day in days if day - one_day not in day_set]
    end_dates = [day for day in days if day + one_day not in day_set]
    return list(zip(start_dates, end_dates))
