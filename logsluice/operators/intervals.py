"""Reports by time-of-day interval, measured from a start time. All dates share the same intervals.

Intervals are at least one minute long, so a day has at most 1,441 of them regardless of input size.
Only these bounded results are ranked in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from logsluice.functions import clock, patterns
from logsluice.functions.rows import row_count
from logsluice.operators.filters import (
    filter_error_hits,
    filter_pattern,
    filter_time_range,
)
from logsluice.operators.levels import count_each_level
from logsluice.operators.parsing import assign_intervals
from logsluice.operators.skew import with_group_aggregates
from logsluice.settings import LEVELS, Settings
from logsluice.sources.workspace import materialize


def error_intervals(entries: DataFrame, settings: Settings) -> DataFrame:
    """Mode 2: count ERROR hits (``n``) per legacy ``interval_label``, without filtering by time range."""
    bucket = clock.legacy_bucket(settings.start_ms, settings.interval_ms)
    label = clock.interval_label(bucket, settings, short=True).alias("interval_label")
    return (
        filter_error_hits(entries, settings.pattern)
        .groupBy(label)
        .agg(row_count().alias("n"))
    )


def top_error_intervals(
    entries: DataFrame, settings: Settings, limit: int | None = None
) -> DataFrame:
    """Rank fixed-width intervals (``place``) by descending ERROR hits (``n``); ties go to the earlier one."""
    hits = _with_bucket(filter_error_hits(entries, settings.pattern), settings)
    counts = hits.groupBy("bucket").agg(row_count().alias("n"))
    rank = row_number().over(Window.orderBy(desc("n"), "bucket")).cast("long")
    ranked = _with_label(counts, settings).withColumn("place", rank)
    return ranked if limit is None else ranked.filter(col("place") <= limit)


def reconcile_error_intervals(entries: DataFrame, settings: Settings) -> DataFrame:
    """Compare ERROR hit counts per interval label under legacy (mode 2) and aligned bucketing."""
    hits = assign_intervals(filter_error_hits(entries, settings.pattern), settings)
    counts = hits.groupBy("legacy_bucket", "bucket").agg(row_count().alias("n"))
    unpivoted = counts.select(
        "n", posexplode(array("legacy_bucket", "bucket")).alias("way", "slot")
    )
    is_legacy, n = col("way") == 0, col("n")
    return (
        unpivoted.groupBy(
            clock.interval_label("slot", settings).alias("interval_label")
        )
        .agg(
            F.sum(when(is_legacy, n).otherwise(0)).alias("n_legacy"),
            F.sum(when(is_legacy, 0).otherwise(n)).alias("n_aligned"),
        )
        .withColumn("difference", col("n_legacy") - col("n_aligned"))
    )


def level_distribution_by_interval(entries: DataFrame, settings: Settings) -> DataFrame:
    """Count lines and hits per level in each fixed-width interval of the time range."""
    counts = (
        _with_bucket(filter_time_range(entries, settings), settings)
        .groupBy("bucket", "level")
        .agg(
            row_count().alias("n_lines"),
            count_if(patterns.is_hit(settings.pattern)).alias("n_matched"),
        )
    )
    return _with_label(counts, settings)


def level_distribution_sheet(entries: DataFrame, settings: Settings) -> DataFrame:
    """Pivot hit counts to one row for every interval of the time range and one column per level."""
    hits = filter_pattern(filter_time_range(entries, settings), settings.pattern)
    counts = (
        _with_bucket(hits, settings)
        .groupBy("bucket")
        .agg(
            *count_each_level(), count_if(~col("level").isin(*LEVELS)).alias("n_other")
        )
    )
    num_buckets = len(range(settings.start_ms, settings.end_ms, settings.interval_ms))
    buckets = entries.sparkSession.range(num_buckets, numPartitions=1).toDF("bucket")
    return _with_label(
        buckets.join(broadcast(counts), "bucket", "left").fillna(0), settings
    )


def match_stats_by_interval(entries: DataFrame, settings: Settings) -> DataFrame:
    """Return total and distinct match counts and the most frequent match per in-range interval and level."""
    counts = (
        _with_bucket(filter_time_range(entries, settings), settings)
        .select(
            "bucket",
            "level",
            explode(patterns.extract_matches(settings.pattern)).alias("instance"),
        )
        .groupBy("bucket", "level", "instance")
        .agg(row_count().alias("n"))
    )
    return counts.groupBy("bucket", "level").agg(
        F.sum("n").alias("n_instances"),
        row_count().alias("n_distinct"),
        F.min(struct(-col("n"), "instance"))["instance"].alias("top_instance"),
        F.max("n").alias("top_n"),
    )


def error_intervals_from_first_entry(
    entries: DataFrame, settings: Settings
) -> DataFrame:
    """Count ERROR hits per file and interval, with intervals anchored at each file's first entry.

    A single scan yields both the hits per millisecond and the offsets needed to find the first entry.
    """
    hit_ms = when(patterns.is_error_hit(settings.pattern), col("tod_ms")).alias(
        "hit_ms"
    )
    counts_per_ms = materialize(
        entries.groupBy("file_id", hit_ms).agg(
            row_count().alias("n"),
            F.min("byte_offset").alias("first_offset"),
            min_by("tod_ms", "byte_offset").alias("first_ms"),
        )
    )
    anchor = min_by("first_ms", "first_offset").alias("anchor")
    anchored = with_group_aggregates(counts_per_ms, "file_id", ["hit_ms"], anchor)
    hits = anchored.filter(isnotnull("hit_ms")).withColumnRenamed("hit_ms", "tod_ms")
    bucket = clock.aligned_bucket(col("anchor"), settings.interval_ms)
    start = col("anchor") + bucket * settings.interval_ms
    return hits.groupBy("file_id", bucket.alias("bucket"), start.alias("start_ms")).agg(
        F.sum("n").alias("n")
    )


def _with_bucket(logs: DataFrame, settings: Settings) -> DataFrame:
    return logs.withColumn(
        "bucket", clock.aligned_bucket(settings.start_ms, settings.interval_ms)
    )


def _with_label(report: DataFrame, settings: Settings) -> DataFrame:
    label = clock.interval_label("bucket", settings).alias("interval_label")
    return report.select(
        "bucket", label, *(name for name in report.columns if name != "bucket")
    )
