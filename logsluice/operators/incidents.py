"""Correlate log lines with the time ranges of incident tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    make_dt_interval,
    sequence,
    struct,
)

from logsluice.functions import clock, patterns
from logsluice.functions.rows import row_count
from logsluice.operators.parsing import with_event_time_for_known_hosts, parse_entries
from logsluice.operators.trends import error_streaks
from logsluice.settings import DAY_MS, DEFAULT_PATTERN, HOUR_MS, MINUTE_MS
from logsluice.sources.workspace import materialize


def explode_ticket_windows(
    incidents: DataFrame, days: DataFrame, width_ms: int, key: str = "host"
) -> DataFrame:
    """Return one row per ticket and overlapping tumbling window, with the window start as ``window_ms``.

    ``opened_ms`` and ``closed_ms`` are the ticket's bounds, rounded outward to milliseconds. Tickets
    with a null ``key`` or bound, or a non-positive duration, are dropped. Only the ``days`` listed by
    ``key`` and ``day_ms`` are expanded, which limits the row count for tickets left open for years.
    """
    opened = col("opened_ms")
    closed = col("closed_ms")
    day = col("day_ms")
    tickets = incidents.filter(col("closed_at") > col("opened_at")).select(
        "incident_id",
        key,
        clock.as_millis("opened_at").alias("opened_ms"),
        clock.as_millis("closed_at", upward=True).alias("closed_ms"),
    )
    first_window_ms = clock.floor_to_window(greatest(opened, day), width_ms)
    last_ms = least(closed, day + DAY_MS) - 1
    return materialize(
        tickets.join(days.select(key, "day_ms").distinct(), key)
        .filter((opened < day + DAY_MS) & (closed > day))
        .withColumn(
            "window_ms", explode(sequence(first_window_ms, last_ms, lit(width_ms)))
        )
        .drop("day_ms")
    )


def level_distribution_per_incident(
    lines: DataFrame, incidents: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Count lines and hits per ticket and level, on its host and strictly between its open and close times.

    Avoids a range join, since a busy host may have many lines and many tickets. Instead, running
    totals are computed per host and hour, and the totals at a ticket's start are subtracted from
    those at its end. Cost scales with lines plus tickets, and the counts in a window partition are
    bounded by the number of milliseconds in an hour.
    """
    host_days = lines.select("host", clock.day_start_ms().alias("day_ms"))
    ticket_windows = explode_ticket_windows(incidents, host_days, HOUR_MS)
    join_keys = ["host", "window_ms"]
    partition_keys = ["host", "window_ms", "level"]
    counts_per_ms = materialize(
        with_event_time_for_known_hosts(parse_entries(lines))
        .withColumn("window_ms", clock.floor_to_window("ts_ms", HOUR_MS))
        .groupBy(*partition_keys, "ts_ms")
        .agg(
            row_count().alias("n_lines"),
            count_if(patterns.is_hit(pattern)).alias("n_hits"),
        )
        # Spark pushes this semi join below the aggregate if the tickets are small enough to broadcast.
        .join(ticket_windows, join_keys, "left_semi")
    )

    bounds = array(
        struct(col("opened_ms").alias("ts_ms"), lit(-1).alias("sign")),
        struct((col("closed_ms") - 1).alias("ts_ms"), lit(1).alias("sign")),
    )
    boundary_rows = ticket_windows.join(
        counts_per_ms.select(*partition_keys).distinct(), join_keys
    )
    boundary_rows = boundary_rows.select(*partition_keys, "incident_id", inline(bounds))

    # A boundary's total includes lines in the same millisecond: their sign is null, and nulls sort first.
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("ts_ms", "sign")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_columns = ("n_lines", "n_hits")
    return (
        counts_per_ms.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window) * col("sign")
                for name in count_columns
            }
        )
        .filter(isnotnull("sign"))
        .groupBy("incident_id", "level")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(col("n_lines") > 0)
    )


def with_ticket_flag(
    windows: DataFrame, incidents: DataFrame, window_minutes: int
) -> DataFrame:
    """Add ``in_incident``: whether a ticket for the row's ``host`` overlaps the window at ``window_ms``."""
    windows = materialize(windows)
    host_days = windows.select(
        "host", clock.floor_to_window("window_ms", DAY_MS).alias("day_ms")
    )
    ticket_windows = explode_ticket_windows(
        incidents, host_days, clock.window_width_ms(window_minutes)
    )
    ticket_windows = ticket_windows.select(
        "host", "window_ms", lit(True).alias("in_incident")
    ).distinct()
    return windows.join(ticket_windows, ["host", "window_ms"], "left").fillna(
        {"in_incident": False}
    )


def unticketed_error_streaks(
    entries: DataFrame,
    incidents: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    window_minutes: int = 5,
    grace_minutes: int = 30,
    unclosed_hours: int = 24,
) -> DataFrame:
    """Return the ``error_streaks`` with no ticket open during them or opened within ``grace_minutes`` after.

    Tickets are entered manually, so hosts are compared case-insensitively. A ticket that was never closed
    is treated as open for ``unclosed_hours``, so that a stale ticket does not mask every later outage.
    A ticket whose close time precedes its open time covers only the instant it was opened.
    """
    opened = col("opened_at")
    closed = coalesce("closed_at", opened + make_dt_interval(hours=lit(unclosed_hours)))
    normalized_incidents = incidents.select(
        "incident_id",
        lower("host").alias("host"),
        (opened - make_dt_interval(mins=lit(grace_minutes))).alias("opened_at"),
        greatest(closed, opened + expr("INTERVAL 1 MICROSECOND")).alias("closed_at"),
    )
    start_ms = clock.as_millis("streak_start")
    end_ms = clock.as_millis("streak_end")
    windows = error_streaks(entries, pattern, window_minutes).select(
        struct("*").alias("streak"),
        lower("host").alias("host"),
        explode(sequence(start_ms, end_ms - 1, lit(window_minutes * MINUTE_MS))).alias(
            "window_ms"
        ),
    )
    flagged = with_ticket_flag(windows, normalized_incidents, window_minutes)
    streaks = flagged.groupBy("streak").agg(bool_or("in_incident").alias("ticketed"))
    return streaks.filter(~col("ticketed")).select("streak.*")
