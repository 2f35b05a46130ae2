"""Compute statistics from sketches, histograms and samples, for logs too large to report on in full."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    log2,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from logsluice.functions import tokens
from logsluice.functions.rows import row_count
from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.filters import filter_pattern
from logsluice.operators.levels import level_distribution, sum_by_level
from logsluice.operators.matches import explode_matches
from logsluice.operators.ordering import top_n_lines_per_group
from logsluice.operators.parsing import parse_entries
from logsluice.operators.skew import broadcast_join_largest_groups
from logsluice.settings import DEFAULT_PATTERN, LEVELS, Settings
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14
_MERGE_FAN_IN = 256
_PERCENTILES = (50, 90, 99)


def daily_instance_sketches(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return the instance count and a HyperLogLog ``sketch`` of the instances per day and recognized level."""
    valid_entries = entries.filter(isnotnull("log_date") & col("level").isin(*LEVELS))
    return (
        explode_matches(valid_entries, pattern)
        .groupBy("log_date", "level")
        .agg(
            row_count().alias("n_instances"),
            hll_sketch_agg("instance", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def approx_distinct_instances(sketches: DataFrame) -> DataFrame:
    """Estimate distinct instances per level from sketches alone, by day and over all days (null ``log_date``)."""
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupingSets(
        [["log_date", "level"], ["level"]], "log_date", "level"
    ).agg(
        F.sum("n_instances").alias("n_instances"),
        distinct_estimate.alias("approx_distinct"),
    )


def approx_frequent_instances(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN, min_share: float = 0.002
) -> DataFrame:
    """Find the instances that make up at least ``min_share`` of all occurrences, using bounded memory.

    Each task builds a Misra-Gries sketch, and the sketches are merged in two stages, so instances are never
    shuffled. The sketch is sized to keep the count error below ``min_share * n_total / 4``.
    There are no false negatives, and no instance with less than half of ``min_share`` is reported.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = 10 * top_k
    partial_sketches = (
        explode_matches(entries, pattern)
        .select("instance", floor(spark_partition_id() / _MERGE_FAN_IN).alias("tier"))
        .groupBy("tier")
        .agg(
            row_count().alias("n"),
            expr(f"approx_top_k_accumulate(instance, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n").alias("n_total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
    )
    candidates = merged.select(inline("top").alias("instance", "approx_n"), "n_total")
    return candidates.filter(col("approx_n") >= col("n_total") * (0.75 * min_share))


def payload_length_quantiles(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return the p50, p90, p99 and maximum payload length of the hits at each level.

    Lengths have low cardinality, so an exact histogram is as small as a sketch would be.
    """
    histogram = (
        filter_pattern(entries, pattern)
        .groupBy("level", tokens.utf16_length("payload").alias("length"))
        .agg(row_count().alias("n"))
    )
    cumulative_window = Window.partitionBy("level").orderBy("length")
    level_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "rank": F.sum("n").over(cumulative_window),
            "total": F.sum("n").over(level_window),
        }
    )
    percentiles = (
        F.min(when(col("rank") * 100 >= col("total") * percent, col("length"))).alias(
            f"p{percent}"
        )
        for percent in _PERCENTILES
    )
    return ranked.groupBy("level").agg(
        F.sum("n").alias("n_hits"), *percentiles, F.max("length").alias("max_len")
    )


def estimate_level_distribution(
    lines: DataFrame, settings: Settings, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the level distribution (mode 1) and its standard error from a ``1 / one_in`` random sample.

    Lines are sampled before parsing, so unsampled lines incur only the scan cost.
    """
    sampled = level_distribution(
        parse_entries(lines.sample(1 / one_in, seed)), settings
    )
    n = col("n_sampled")
    return sum_by_level(sampled, n_sampled=col("n")).withColumns(
        {"approx_n": n * one_in, "std_error": sqrt(n * (one_in * (one_in - 1)))}
    )


def sample_lines_per_level(
    entries: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``size`` lines per level without replacement; ``n_level`` is the level's population size.

    The lines with the smallest position hashes are selected, so the sample is independent of input
    partitioning and is not biased by duplicates. A log-scale histogram of the hashes gives a cutoff
    for each level, and only the few lines within the cutoff are ranked.
    """
    position_hash = shiftrightunsigned(xxhash64(lit(seed), *POSITION_COLUMNS), 1)
    magnitude = floor(log2(position_hash + 1.0))
    cumulative_window = Window.partitionBy("level").orderBy("magnitude")
    n_below = F.sum("count").over(cumulative_window) - col("count")
    cutoffs = materialize(
        deduplicate_lines(entries.select(*POSITION_COLUMNS, "level"))
        .groupBy("level", magnitude.alias("magnitude"))
        .count()
        .withColumn("needed", when(n_below < size, col("magnitude")))
        .groupBy("level")
        .agg(F.sum("count").alias("n_level"), F.max("needed").alias("bar"))
    )
    with_cutoffs = broadcast_join_largest_groups(
        entries, cutoffs, "level", size="n_level"
    )
    candidates = with_cutoffs.filter(coalesce(magnitude <= col("bar"), lit(True)))
    sampled = top_n_lines_per_group(
        candidates.select(*POSITION_COLUMNS, "level", "line"),
        "level",
        [position_hash],
        size,
    )
    return sampled.join(cutoffs, "level").select(
        *POSITION_COLUMNS, "level", "line", "n_level"
    )
