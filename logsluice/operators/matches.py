"""Reports on regex matches and the payloads that contain them, including multi-pattern scans."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    octet_length,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from logsluice.functions import clock, patterns, tokens
from logsluice.functions.rows import evaluate_once, row_count
from logsluice.operators.filters import filter_pattern
from logsluice.operators.ordering import top_n_lines_per_group
from logsluice.operators.skew import broadcast_join_largest_groups
from logsluice.settings import DEFAULT_PATTERN, Settings
from logsluice.sources.tables import POSITION_COLUMNS

_LENGTHS = ("match_len", "payload_len")


def explode_matches(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return one row per match in each payload, with the matched text as ``instance``."""
    return logs.withColumn("instance", explode(patterns.extract_matches(pattern)))


def pattern_instances(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count occurrences (``n``) of each matched ``instance`` per ``level``."""
    return (
        explode_matches(entries, pattern)
        .groupBy("level", "instance")
        .agg(row_count().alias("n"))
    )


def payload_counts(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count hits (``n``) per distinct ``payload``. The output size grows with the input."""
    return (
        filter_pattern(entries, pattern).groupBy("payload").agg(row_count().alias("n"))
    )


def longest_match_message(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return, per level, the maximum match length and the length of the longest payload with such a match."""
    match_columns = evaluate_once(
        held=patterns.extract_matches(pattern),
        payload_len=tokens.utf16_length("payload"),
    )
    by_length = (
        entries.select("level", match_columns)
        .withColumn("instance", explode("held"))
        .groupBy("level", tokens.utf16_length("instance").alias("match_len"))
        .agg(F.max("payload_len").alias("payload_len"))
    )
    return (
        by_length.groupBy("level")
        .agg(F.max(struct(*_LENGTHS)).alias("best"))
        .select("level", "best.*")
    )


def longest_messages_per_level(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` lines per level by match length, breaking ties by payload length.

    A first pass finds each level's top ``limit`` length pairs, which have low cardinality. At least
    ``limit`` lines meet the lowest pair, so it serves as a threshold to prune lines before shuffling
    and ranking.
    """
    length_exprs = {
        "match_len": array_max(
            transform(patterns.extract_matches(pattern), tokens.utf16_length)
        ),
        "payload_len": tokens.utf16_length("payload"),
    }
    order = list(map(desc, _LENGTHS))
    lengths = struct(*_LENGTHS)
    is_top_n = row_number().over(Window.partitionBy("level").orderBy(*order)) <= limit
    thresholds = (
        filter_pattern(entries, pattern)
        .withColumns(length_exprs)
        .groupBy("level", *_LENGTHS)
        .count()
        .withColumn("best", when(is_top_n, lengths))
        .groupBy("level")
        .agg(
            F.sum("count").alias("n"),
            F.min("best").alias("bar"),
            F.min("best.payload_len").alias("shortest"),
        )
    )
    candidates = (
        broadcast_join_largest_groups(entries, thresholds, "level", size="n")
        .filter(octet_length("payload") >= zeroifnull("shortest"))
        .select(
            "level", *POSITION_COLUMNS, "line", "bar", evaluate_once(**length_exprs)
        )
        .filter(isnotnull("match_len") & (isnull("bar") | (lengths >= col("bar"))))
    )
    return top_n_lines_per_group(candidates, "level", order, limit).select(
        "level", "place", *POSITION_COLUMNS, *_LENGTHS, "line"
    )


def multi_pattern_scan(
    entries: DataFrame, regexes: Mapping[int, str], settings: Settings
) -> DataFrame:
    """Compute hits, in-range hits and max hit payload length per ``pattern_id`` and level in a single scan.

    ``regexes`` maps ids to valid patterns. Each distinct pattern is compiled once per task and
    evaluated once per line. The pattern in ``settings`` is ignored.
    """
    regex_to_index = {
        regex: index for index, regex in enumerate(dict.fromkeys(regexes.values()))
    }
    matched_indices = array(
        *(
            when(patterns.is_hit(regex), index)
            for regex, index in regex_to_index.items()
        )
    )
    counts = (
        entries.withColumn("slot", explode(matched_indices.cast("array<int>")))
        .filter(isnotnull("slot"))
        .groupBy("slot", "level")
        .agg(
            row_count().alias("n_hits"),
            count_if(clock.in_time_range(settings)).alias("n_in_range"),
            F.max(tokens.utf16_length("payload")).alias("max_len"),
        )
    )
    ids_by_index = [
        [pattern_id for pattern_id, pattern in regexes.items() if pattern == regex]
        for regex in regex_to_index
    ]
    pattern_ids = from_json(lit(json.dumps(ids_by_index)), "ARRAY<ARRAY<BIGINT>>")[
        col("slot")
    ]
    return counts.select(
        explode(pattern_ids).alias("pattern_id"),
        "level",
        "n_hits",
        "n_in_range",
        "max_len",
    )
