"""Backtest every possible alert threshold against the incident tickets."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    translate,
    zeroifnull,
)

from logsluice.functions import clock
from logsluice.functions.rows import row_count
from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.filters import filter_error_hits
from logsluice.operators.parsing import with_event_time_for_known_hosts
from logsluice.settings import (
    DAY_MS,
    DEFAULT_PATTERN,
    MINUTE_MS,
    SECOND_MS,
    SettingError,
)
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

_NEVER = 2**62


def backtest_error_alerts(
    entries: DataFrame,
    incidents: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    window_minutes: int = 15,
    slide_minutes: int = 5,
) -> DataFrame:
    """Count the alerts raised and tickets detected when each observed window score is used as the ``threshold``.

    A host's sliding window is scored by its deduplicated ERROR hit count and alerts at the window end. It matches
    overlapping tickets for the same host, ignoring ASCII case; a ticket without ``closed_at`` is still open.
    ``median_delay_s`` is the lower median of the seconds from a ticket's opening to its first matching alert.

    Only the thresholds are ranked in a single task. They are few, since n distinct scores need about n^2/6 hits.
    """
    slide_ms = clock.window_width_ms(slide_minutes)
    window_ms = window_minutes * MINUTE_MS
    if window_minutes < 1 or window_minutes % slide_minutes:
        raise SettingError("window_minutes must be a multiple of slide_minutes")
    normalized_host = translate(
        "host", string.ascii_uppercase, string.ascii_lowercase
    ).alias("host")
    hits = with_event_time_for_known_hosts(filter_error_hits(entries, pattern))
    bucketed_hits = deduplicate_lines(
        hits.select(
            *POSITION_COLUMNS,
            "host",
            clock.floor_to_window("ts_ms", slide_ms).alias("slide"),
        )
    )
    window_ends = explode(
        sequence(col("slide") + slide_ms, col("slide") + window_ms, lit(slide_ms))
    )
    by_window = (
        bucketed_hits.groupBy("host", "slide")
        .count()
        .withColumn("end", window_ends)
        .groupBy("host", "end")
    )
    windows = materialize(
        by_window.agg(F.sum("count").alias("score")).select(
            normalized_host, "end", "score"
        )
    )

    # A ticket overlaps the windows that end strictly between ``since`` and ``until``.
    has_valid_interval = isnull("closed_at") | (col("closed_at") > col("opened_at"))
    tickets = incidents.filter(isnotnull("host") & has_valid_interval).select(
        "incident_id",
        normalized_host,
        clock.as_millis("opened_at").alias("since"),
        coalesce(
            clock.as_millis("closed_at", upward=True) + window_ms, lit(_NEVER)
        ).alias("until"),
        clock.as_millis("opened_at", upward=True).alias("waiting_since"),
    )
    thresholds = materialize(_count_alerts_by_threshold(windows, tickets))
    return thresholds.join(
        _summarize_detections_by_threshold(windows, tickets, thresholds),
        "place",
        "left",
    ).select(
        col("score").alias("threshold"),
        "n_alerts",
        "n_confirmed",
        (col("n_alerts") - col("n_confirmed")).alias("n_false"),
        lit(tickets.count()).cast("long").alias("n_tickets"),
        zeroifnull("n_caught").alias("n_caught"),
        "median_delay_s",
    )


def _count_alerts_by_threshold(windows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each ``score``, its ascending rank (``place``), and total and confirmed window counts at or above it."""
    ticket_starts = tickets.groupBy("host", col("since").alias("end")).agg(
        F.max("until").alias("until")
    )
    preceding_window = (
        Window.partitionBy("host")
        .orderBy("end")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = windows.unionByName(ticket_starts, allowMissingColumns=True)
    labelled = timeline.withColumn(
        "confirmed", F.max("until").over(preceding_window) > col("end")
    ).filter(isnotnull("score"))
    score_desc_window = Window.orderBy(desc("score"))
    return (
        labelled.groupBy("score")
        .agg(row_count().alias("n"), count_if("confirmed").alias("confirmed"))
        .select(
            "score",
            row_number().over(Window.orderBy("score")).alias("place"),
            F.sum("n").over(score_desc_window).alias("n_alerts"),
            F.sum("confirmed").over(score_desc_window).alias("n_confirmed"),
        )
    )


def _summarize_detections_by_threshold(
    windows: DataFrame, tickets: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the number of detected tickets and their median delay for each threshold rank (``place``).

    A window can be a ticket's first alert only if it outscores all earlier windows of that ticket. After its opening
    day, a ticket is therefore matched only to windows that set a new running maximum for their own day.
    """

    def max_preceding_rank(*partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("end", desc("place"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.max("place").over(preceding_window))

    rank, day, end, since, until = map(col, ("place", "day", "end", "since", "until"))
    ranked = windows.join(broadcast(thresholds.select("score", "place")), "score")
    ranked = ranked.withColumn("day", clock.floor_to_window(end, DAY_MS))
    ticket_days = tickets.join(ranked.select("host", "day").distinct(), "host")
    ticket_days = ticket_days.filter((since < day + DAY_MS) & (until > day))
    matched = ticket_days.join(
        ranked.withColumn("tops_its_day", rank > max_preceding_rank("host", "day")),
        ["host", "day"],
    )
    matched = matched.filter(
        (end > since) & (end < until) & (col("tops_its_day") | (since >= day))
    )

    first_alerts = matched.withColumn(
        "reached", max_preceding_rank("incident_id")
    ).filter(rank > col("reached"))
    delay = floor((end - col("waiting_since")) / SECOND_MS).alias("delay")
    delays = first_alerts.select(
        explode(sequence(col("reached") + 1, rank)).alias("place"), delay
    )
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("long")
    return delays.groupBy("place").agg(
        row_count().alias("n_caught"), median.alias("median_delay_s")
    )
