"""Per-host error trends over time.

Lines are first counted per host and time window, using map-side partial aggregation. Window functions
then process at most one row per host and calendar window, regardless of the host's log volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from logsluice.functions import clock, patterns
from logsluice.functions.rows import row_count
from logsluice.operators.filters import filter_error_hits
from logsluice.operators.parsing import with_event_time, with_event_time_for_known_hosts
from logsluice.settings import DEFAULT_PATTERN, HOUR_MS, MINUTE_MS


def aggregate_by_host_window(
    entries: DataFrame, window_minutes: int, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``host`` and calendar window; ``window_ms`` is the window start."""
    window = clock.floor_to_window("ts_ms", clock.window_width_ms(window_minutes))
    return (
        with_event_time_for_known_hosts(entries)
        .groupBy("host", window.alias("window_ms"))
        .agg(*aggregates)
    )


def window_start() -> Column:
    """Convert ``window_ms`` to a timestamp column named ``window_start``."""
    return clock.as_timestamp("window_ms").alias("window_start")


def error_intervals_multi_width(
    entries: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    widths_minutes: Sequence[int] = (1, 5, 15, 60),
) -> DataFrame:
    """Count ERROR hits and distinct hosts per calendar window at several widths, rolled up from the finest grain."""
    base_width_ms = gcd(*map(clock.window_width_ms, widths_minutes))
    base_counts = (
        with_event_time(filter_error_hits(entries, pattern))
        .groupBy("host", clock.floor_to_window("ts_ms", base_width_ms).alias("cell_ms"))
        .agg(row_count().alias("n"))
        .withColumn("width_minutes", explode(lit(sorted(set(widths_minutes)))))
    )
    window = clock.floor_to_window("cell_ms", col("width_minutes") * MINUTE_MS).alias(
        "window_ms"
    )
    return (
        base_counts.groupBy("width_minutes", window)
        .agg(F.sum("n").alias("n"), count_distinct("host").alias("n_hosts"))
        .select("width_minutes", window_start(), "n", "n_hosts")
    )


def top_error_intervals_per_host(
    entries: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    window_minutes: int = 5,
    top_n: int = 3,
) -> DataFrame:
    """Return each host's ``top_n`` windows by ERROR hits, with their ``share`` of the host's total."""
    counts = aggregate_by_host_window(
        filter_error_hits(entries, pattern), window_minutes, row_count().alias("n")
    )
    rank_window = Window.partitionBy("host").orderBy(desc("n"), "window_ms")
    host_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.select(
        "host",
        F.row_number().over(rank_window).cast("long").alias("place"),
        window_start(),
        "n",
        (col("n") / F.sum("n").over(host_window)).alias("share"),
    )
    return ranked.filter(col("place") <= top_n)


def rolling_error_rate(entries: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute each host's fraction of ERROR lines over the trailing hour, as of the end of each window."""
    counts = aggregate_by_host_window(
        entries, window_minutes, row_count().alias("n_lines"), _error_count()
    )
    lookback_ms = max(HOUR_MS - window_minutes * MINUTE_MS, 0)
    rolling_window = (
        Window.partitionBy("host").orderBy("window_ms").rangeBetween(-lookback_ms, 0)
    )
    totals = counts.select(
        "host",
        window_start(),
        "n_lines",
        "n_errors",
        F.sum("n_lines").over(rolling_window).alias("hour_lines"),
        F.sum("n_errors").over(rolling_window).alias("hour_errors"),
    )
    return totals.withColumn("error_rate", col("hour_errors") / col("hour_lines"))


def daily_error_change(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Compare each host's daily ERROR hits with the previous calendar day, if it has logs for that day."""
    daily_counts = (
        with_event_time_for_known_hosts(entries)
        .groupBy("host", "log_date")
        .agg(
            row_count().alias("n_lines"),
            count_if(patterns.is_error_hit(pattern)).alias("n_error_hits"),
        )
    )
    previous_day_window = (
        Window.partitionBy("host").orderBy(unix_date("log_date")).rangeBetween(-1, -1)
    )
    previous_hits = col("previous_hits")
    return daily_counts.withColumn(
        "previous_hits", F.max("n_error_hits").over(previous_day_window)
    ).withColumn(
        "relative_change",
        try_divide(col("n_error_hits") - previous_hits, previous_hits),
    )


def error_streaks(
    entries: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    window_minutes: int = 5,
    min_windows: int = 2,
) -> DataFrame:
    """Find streaks of at least ``min_windows`` consecutive windows in which a host logged ERROR hits."""
    width_ms = clock.window_width_ms(window_minutes)
    counts = aggregate_by_host_window(
        filter_error_hits(entries, pattern), window_minutes, row_count().alias("n")
    )
    # Gaps and islands: window start minus row number times width is constant within a streak and identifies it.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("host").orderBy("window_ms"))
        .cast("long")
    )
    return (
        counts.withColumn("run", col("window_ms") - row_number * width_ms)
        .groupBy("host", "run")
        .agg(
            clock.as_timestamp(F.min("window_ms")).alias("streak_start"),
            clock.as_timestamp(F.max("window_ms") + width_ms).alias("streak_end"),
            row_count().alias("n_windows"),
            F.sum("n").alias("n_hits"),
            F.max("n").alias("peak_hits"),
        )
        .filter(col("n_windows") >= min_windows)
        .drop("run")
    )


def clipped_error_baseline(entries: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each host's baseline hourly ERROR count, excluding outage hours by sigma clipping.

    Hours more than ``sigmas`` standard deviations above the mean are removed until no outliers remain.
    Each removal lowers both the mean and the standard deviation, so clipping converges at the largest
    count that is not an outlier among the counts up to and including it. Cumulative sums find that count
    in a single pass with integer arithmetic, regardless of how many iterations clipping would take.
    """
    if sigmas < 1:
        raise ValueError("sigmas must be at least 1")
    hourly_counts = aggregate_by_host_window(entries, 60, _error_count())
    errors = col("n_errors").cast("decimal(19,0)")
    cumulative_window = Window.partitionBy("host").orderBy("n_errors")
    cumulative_sums = hourly_counts.withColumns(
        {
            "n": row_count().over(cumulative_window),
            "total": F.sum(errors).over(cumulative_window),
            "squares": F.sum(errors * errors).over(cumulative_window),
        }
    )
    n, total = col("n"), col("total")
    scaled_deviation = n * errors - total
    scaled_variance = n * col("squares") - total * total
    n_if_inlier = when(
        scaled_deviation * scaled_deviation <= scaled_variance * sigmas**2, n
    )
    return cumulative_sums.groupBy("host").agg(
        row_count().alias("n_hours"),
        F.max(n_if_inlier).alias("n_kept"),
        max_by(total.cast("double") / n, n_if_inlier).alias("mean_errors"),
        max_by(sqrt(scaled_variance) / n, n_if_inlier).alias("stddev_errors"),
    )


def _error_count() -> Column:
    return count_if(col("level") == "ERROR").alias("n_errors")
