"""As-of joins that match log lines to the nearest line in time without generating all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    isnotnull,
    last,
    sequence,
    struct,
    when,
)

from logsluice.functions import patterns
from logsluice.operators.parsing import with_event_time_for_known_hosts
from logsluice.settings import DEFAULT_PATTERN, MINUTE_MS
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

# Wider time buckets (cells) replicate fewer reference events to the next bucket; narrower ones give smaller tasks.
_TOLERANCES_PER_CELL = 6


def as_of_self_join(
    events: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    is_reference: Column,
    tolerance_ms: int,
) -> DataFrame:
    """As-of join each non-reference event to the latest preceding reference event in the same table.

    The reference must have the same ``keys`` and be strictly earlier by at most ``tolerance_ms``;
    timestamp ties go to the greatest position. Each non-reference event is returned once, with the
    reference's position in the ``mark`` struct and the time difference in ``gap_ms``. Both are null
    if there is no match. Negate ``event_time`` for a forward join.

    Events are pre-aggregated to one row per millisecond, and the window is partitioned by time bucket.
    Partition size is therefore bounded by the bucket width, even with heavy key or timestamp skew.
    """
    events = materialize(
        events.withColumns({"_time": event_time, "_is_mark": is_reference})
    )
    event_time = col("_time")
    is_reference = col("_is_mark")
    events_per_ms = events.groupBy(*keys, event_time).agg(
        F.max(when(is_reference, struct(*POSITION_COLUMNS))).alias("own_mark"),
        bool_or(~is_reference).alias("asks"),
    )

    width_ms = tolerance_ms * _TOLERANCES_PER_CELL
    has_reference = isnotnull("own_mark")
    event_bucket = floor(event_time / width_ms)
    last_bucket = when(
        has_reference, floor((event_time + tolerance_ms) / width_ms)
    ).otherwise(event_bucket)
    lookback_window = (
        Window.partitionBy(*keys, "cell")
        .orderBy(event_time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = (
        events_per_ms.withColumn("cell", explode(sequence(event_bucket, last_bucket)))
        .withColumns(
            {
                "mark": last("own_mark", ignorenulls=True).over(lookback_window),
                "gap_ms": event_time
                - F.max(when(has_reference, event_time)).over(lookback_window),
            }
        )
        .filter(
            col("asks")
            & (col("cell") == event_bucket)
            & (col("gap_ms") <= tolerance_ms)
        )
        .select(*keys, event_time, "mark", "gap_ms")
    )
    left_events = events.filter(~is_reference).distinct()
    return left_events.join(matches, [*keys, "_time"], "left").drop("_time", "_is_mark")


def last_warning_before_error(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN, within_minutes: int = 10
) -> DataFrame:
    """For each ERROR hit, return the position and lead time of the host's last prior WARN within the tolerance."""
    is_warning = col("level") == "WARN"
    events = with_event_time_for_known_hosts(
        entries.filter(is_warning | patterns.is_error_hit(pattern))
    )
    events = events.select("host", "ts_ms", "level", *POSITION_COLUMNS)
    joined = as_of_self_join(
        events, ["host"], col("ts_ms"), is_warning, within_minutes * MINUTE_MS
    )
    return joined.select(
        *POSITION_COLUMNS,
        col("mark.file_id").alias("warn_file_id"),
        col("mark.byte_offset").alias("warn_byte_offset"),
        col("gap_ms").alias("lead_ms"),
    )


def escalation_events(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Build the input for ``warning_escalations``: WARN and ERROR hits with their first match as ``instance``."""
    hits = entries.filter(col("level").isin("WARN", "ERROR") & patterns.is_hit(pattern))
    return with_event_time_for_known_hosts(hits).withColumn(
        "instance", patterns.extract_first_match(pattern)
    )


def warning_escalations(events: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Return warnings followed within the tolerance by an error with the same host and match, plus ``delay_ms``."""
    keys = ["host", "instance"]
    events = events.select(*keys, "log_date", "ts_ms", "level", *POSITION_COLUMNS)
    is_error = col("level") == "ERROR"
    joined = as_of_self_join(
        events, keys, -col("ts_ms"), is_error, within_minutes * MINUTE_MS
    )
    escalated = joined.filter(isnotnull("gap_ms"))
    return escalated.select(
        *POSITION_COLUMNS, "log_date", "instance", col("gap_ms").alias("delay_ms")
    )
