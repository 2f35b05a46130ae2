"""Report on delivery lag and duplicate deliveries of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, shiftright, when

from logsluice.functions import clock, patterns
from logsluice.functions.rows import row_count
from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.parsing import with_event_time_for_known_hosts
from logsluice.settings import DEFAULT_PATTERN, MINUTE_MS
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

_BAND_BITS = 10


def late_lines_report(entries: DataFrame, late_after_minutes: int = 5) -> DataFrame:
    """Return the number of lines collected early or late, and the median and maximum lag, per host.

    The median is exact (the lower median for an even count) and is computed without sorting a host's lines.
    A histogram with buckets of about one second locates the median, and only that bucket is then
    counted at millisecond resolution. Duplicate lines count once.
    """
    lag = col("lag")
    lag_expr = (clock.as_millis("collected_at") - col("ts_ms")).alias("lag")
    lags = deduplicate_lines(
        with_event_time_for_known_hosts(entries).select(
            *POSITION_COLUMNS, "host", lag_expr
        )
    ).drop(*POSITION_COLUMNS)
    lags = materialize(lags).withColumn("band", shiftright(lag, _BAND_BITS))

    histogram = lags.groupBy("host", "band").agg(
        row_count().alias("n"),
        count_if(lag < 0).alias("n_early"),
        count_if(lag > late_after_minutes * MINUTE_MS).alias("n_late"),
        F.max(lag).alias("max_lag_ms"),
    )
    cumulative_window = Window.partitionBy("host").orderBy("band")
    host_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_lines = F.sum("n").over(host_window)
    n_before = F.sum("n").over(cumulative_window) - col("n")
    median_buckets = histogram.withColumns(
        {
            "n_lines": n_lines,
            "n_early": F.sum("n_early").over(host_window),
            "n_late": F.sum("n_late").over(host_window),
            "max_lag_ms": F.max("max_lag_ms").over(host_window),
            "middle_rank": shiftright(n_lines + 1, 1) - n_before,
        }
    ).filter(col("middle_rank").between(1, col("n")))

    summary_cols = ["host", "n_lines", "n_early", "n_late", "max_lag_ms"]
    rank = F.sum("count").over(Window.partitionBy("host").orderBy(lag))
    return (
        lags.join(materialize(median_buckets), ["host", "band"])
        .groupBy(*summary_cols, "middle_rank", lag)
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") >= col("middle_rank"))
        .groupBy(*summary_cols)
        .agg(F.min(lag).alias("median_lag_ms"))
        .select("host", "n_lines", "n_early", "n_late", "median_lag_ms", "max_lag_ms")
    )


def redelivery_report(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count distinct lines and hits, and their duplicate deliveries, per host and level.

    The numbered reports count every delivery, so they overcount each level by its number of duplicates.
    """
    n_duplicates = col("count") - 1
    deliveries = entries.groupBy(
        *POSITION_COLUMNS, "host", "level", patterns.is_hit(pattern).alias("hit")
    ).count()
    return deliveries.groupBy("host", "level").agg(
        row_count().alias("n_lines"),
        F.sum(n_duplicates).alias("n_extra_lines"),
        count_if("hit").alias("n_hits"),
        F.sum(when(col("hit"), n_duplicates).otherwise(0)).alias("n_extra_hits"),
        F.max("count").alias("max_deliveries"),
    )
