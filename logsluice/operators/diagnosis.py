"""Identify the pattern instance that best characterizes each incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
)

from logsluice.functions import clock, patterns
from logsluice.functions.rows import row_count
from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.incidents import explode_ticket_windows
from logsluice.operators.parsing import with_event_time_for_known_hosts
from logsluice.settings import DAY_MS, DEFAULT_PATTERN, MINUTE_MS
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

_WINDOW_MS = 15 * MINUTE_MS


def diagnose_incidents(
    entries: DataFrame, incidents: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return each ticket's ``signature``: its most distinctive instance relative to fleet-wide warnings and errors.

    ``n_inside`` counts lines with the instance on the ticket's host strictly between its open and close times;
    ``n_fleet`` counts them across all hosts and times. The signature maximizes ``n_inside^2 / n_fleet``, with ties
    going to the lexicographically smallest instance. ``n_other_hosts`` counts the other hosts that logged it while
    the ticket was open. Tickets without any instance get nulls.
    """
    hits = with_event_time_for_known_hosts(
        entries.filter(col("level").isin("WARN", "ERROR") & patterns.is_hit(pattern))
    )
    instances = array_distinct(patterns.extract_matches(pattern)).alias("instance")
    lines = deduplicate_lines(
        hits.select(*POSITION_COLUMNS, "host", "ts_ms", instances)
    ).withColumn("instance", explode("instance"))
    occurrences = materialize(
        lines.groupBy("host", "instance", "ts_ms").agg(row_count().alias("n"))
    )

    fleet_counts = materialize(
        occurrences.groupBy("instance").agg(F.sum("n").alias("n_fleet"))
    )
    incident_counts = (
        _join_occurrences_to_tickets(incidents, occurrences, "host")
        .groupBy("incident_id", "instance")
        .agg(F.sum("n").alias("n_inside"))
    )
    sort_key = struct(
        *(-part for part in _distinctiveness_sort_keys()),
        "instance",
        "n_inside",
        "n_fleet",
    )
    signatures = (
        incident_counts.join(fleet_counts, "instance")
        .groupBy("incident_id")
        .agg(F.min(sort_key).alias("best"))
    )
    diagnosed = materialize(
        incidents.join(signatures, "incident_id", "left").select("*", "best.instance")
    )

    host_counts = (
        _join_occurrences_to_tickets(diagnosed, occurrences, "instance")
        .groupBy("incident_id")
        .agg(count_distinct("host").alias("n"))
    )
    return diagnosed.join(host_counts, "incident_id", "left").select(
        "incident_id",
        col("instance").alias("signature"),
        "best.n_inside",
        "best.n_fleet",
        (col("n") - 1).alias("n_other_hosts"),
    )


def _join_occurrences_to_tickets(
    tickets: DataFrame, occurrences: DataFrame, join_key: str
) -> DataFrame:
    """Join each ticket on ``join_key`` to the occurrences strictly between its open and close times.

    Fully covered windows are pre-aggregated, so only the two boundary windows join to individual occurrences.
    """
    window_start, event_time, opened, closed = map(
        col, ("window_ms", "ts_ms", "opened_ms", "closed_ms")
    )
    days = occurrences.select(
        join_key, clock.floor_to_window(event_time, DAY_MS).alias("day_ms")
    )
    ticket_windows = explode_ticket_windows(tickets, days, _WINDOW_MS, join_key)
    ticket_windows = ticket_windows.withColumn(
        "whole", (opened < window_start) & (closed >= window_start + _WINDOW_MS)
    )
    detail_rows = occurrences.withColumns(
        {
            "window_ms": clock.floor_to_window(event_time, _WINDOW_MS),
            "whole": lit(False),
        }
    )
    window_totals = detail_rows.groupBy("host", "instance", "window_ms").agg(
        F.sum("n").alias("n"), lit(True).alias("whole")
    )
    joined = ticket_windows.join(
        detail_rows.unionByName(window_totals, allowMissingColumns=True),
        [join_key, "window_ms", "whole"],
    )
    return joined.filter(col("whole") | ((event_time > opened) & (event_time < closed)))


def _distinctiveness_sort_keys() -> list[Column]:
    """Return sort keys for ``n_inside^2 / n_fleet``, using long division to 36 decimal places for exact ordering."""
    dividend = "CAST(n_inside AS DECIMAL(18)) * CAST(n_inside AS DECIMAL(18))"
    sort_keys = []
    for _ in range(3):
        sort_keys.append(expr(f"({dividend}) DIV n_fleet"))
        dividend = f"CAST(({dividend}) % n_fleet AS DECIMAL(18)) * {10**18}BD"
    return sort_keys
