"""Reports by log level.

There are only a few levels, so each is a hot key. Every report here uses map-side partial
aggregation, so a task shuffles one row per key regardless of how many lines it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring_index,
    try_divide,
    when,
)

from logsluice.functions import clock, patterns, tokens
from logsluice.functions.rows import row_count
from logsluice.operators.filters import filter_pattern
from logsluice.operators.parsing import level_tokens
from logsluice.settings import DEFAULT_PATTERN, LEVELS, TIME_REGEX, Settings

UNKNOWN = "unknown"

_FULL_LAYOUT = rf"^{TIME_REGEX} \[([^\]]*+\] ++(?:TRACE|{'|'.join(LEVELS)}))(?: |\z)"


def level_distribution(entries: DataFrame, settings: Settings) -> DataFrame:
    """Mode 1: count hits in the time range (``n``) per ``level``. Levels with no hits report 0."""
    is_hit_in_range = clock.in_time_range(settings) & patterns.is_hit(settings.pattern)
    return entries.groupBy("level").agg(count_if(is_hit_in_range).alias("n"))


def level_token_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mode 3: count occurrences (``n``) of each level token at any position in any line."""
    return level_tokens(lines).groupBy(*by, "level").agg(row_count().alias("n"))


def max_payload_length(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Mode 4: return the longest matching payload length (``max_len``) per ``level``, ignoring timestamps."""
    hits = filter_pattern(logs.filter(isnotnull("level")), pattern)
    return hits.groupBy("level").agg(
        F.max(tokens.utf16_length("payload")).alias("max_len")
    )


def longest_payload_position(
    logs: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Like ``max_payload_length``, plus the earliest ``file_id`` and ``byte_offset`` of a hit that long."""
    hits = filter_pattern(logs.filter(isnotnull("level")), pattern)
    sort_key = struct(
        (-tokens.utf16_length("payload")).alias("negated_length"),
        "file_id",
        "byte_offset",
    )
    longest = hits.groupBy("level").agg(F.min(sort_key).alias("best"))
    return longest.select(
        "level",
        (-col("best.negated_length")).alias("max_len"),
        "best.file_id",
        "best.byte_offset",
    )


def level_message_counts(entries: DataFrame) -> DataFrame:
    """Count entries (``n``) per ``level``."""
    return entries.groupBy("level").agg(row_count().alias("n"))


def level_totals(
    entries: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``n_lines``, ``n_hits``, ``n_in_range`` and the hits' ``max_len`` per ``by`` and ``level``."""
    hit_length = when(patterns.is_hit(settings.pattern), tokens.utf16_length("payload"))
    return (
        entries.withColumn("hit_length", hit_length)
        .groupBy(*by, "level")
        .agg(
            row_count().alias("n_lines"),
            count("hit_length").alias("n_hits"),
            count_if(isnotnull("hit_length") & clock.in_time_range(settings)).alias(
                "n_in_range"
            ),
            F.max("hit_length").alias("max_len"),
        )
    )


def level_rollup_by_app_and_host(
    entries: DataFrame, files: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Roll up line, hit and file counts and max hit payload length per level at host, app and fleet ``grain``.

    Lines are pre-aggregated per file before joining the ``files`` listing, which avoids join skew.
    A missing application or host is reported as ``unknown``.
    """
    per_file = level_totals(entries, Settings(pattern), by=["file_id", "host"])
    enriched = per_file.join(files.select("file_id", "app"), "file_id", "left").fillna(
        UNKNOWN, ["app", "host"]
    )
    grouping_sets = [["app", "host", "level"], ["app", "level"], ["level"]]
    totals = enriched.groupingSets(grouping_sets, "app", "host", "level").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_hits").alias("n_hits"),
        count_distinct("file_id").alias("n_files"),
        F.max("max_len").alias("max_len"),
    )
    grain = (
        when(isnotnull("host"), "host").when(isnotnull("app"), "app").otherwise("fleet")
    )
    return totals.select(grain.alias("grain"), "*")


def thread_level_counts(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count lines, files and hits per ``thread`` and ``level``.

    Lines are parsed by bracket delimiters rather than by token, so thread names may contain spaces.
    """
    # A single regex match captures "thread] LEVEL", which is split after aggregation.
    headers = lines.select(
        "file_id",
        "line",
        explode(regexp_extract_all("line", lit(_FULL_LAYOUT), 1)).alias("header"),
    )
    per_file = headers.groupBy("header", "file_id").agg(
        row_count().alias("n_lines"),
        count_if(patterns.is_hit(pattern, tokens.payload())).alias("n_hits"),
    )
    thread = substring_index("header", "]", 1).alias("thread")
    level = substring_index("header", " ", -1).alias("level")
    return per_file.groupBy(thread, level).agg(
        F.sum("n_lines").alias("n_lines"),
        count_distinct("file_id").alias("n_files"),
        F.sum("n_hits").alias("n_hits"),
    )


def reconcile_level_counts(lines: DataFrame) -> DataFrame:
    """Break down mode 3 counts by where the token occurs: level field, elsewhere, or in a malformed line."""
    line_tokens = lines.select(
        "line", posexplode(tokens.all_tokens()).alias("place", "level")
    )
    is_valid = tokens.is_entry()
    counts = (
        line_tokens.filter(col("level").isin(*LEVELS))
        .groupBy("level", is_valid.alias("sound"), (col("place") == 2).alias("third"))
        .agg(row_count().alias("n"))
    )
    n = col("n")
    is_valid = col("sound")
    is_level_field = col("third")
    return sum_by_level(
        counts,
        n_tokens=n,
        n_as_level=when(is_valid & is_level_field, n),
        n_elsewhere=when(is_valid & ~is_level_field, n),
        n_in_malformed=when(~is_valid, n),
    )


def missed_matches(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count lines per level that match only outside the payload. Reports search only the payload and miss these."""
    is_hit = col("hit")
    counts = (
        entries.withColumn("hit", patterns.is_hit(pattern))
        .groupBy("level")
        .agg(
            row_count().alias("n_lines"),
            count_if(is_hit).alias("n_payload_hits"),
            count_if(~is_hit & patterns.is_hit(pattern, "line")).alias("n_missed"),
        )
    )
    n_matching = col("n_missed") + col("n_payload_hits")
    return counts.withColumn("missed_share", try_divide("n_missed", n_matching))


def sum_by_level(df: DataFrame, **metrics: Column) -> DataFrame:
    """Sum the named metrics per level. All four levels get a row, zero-filled where there is no data."""
    values = df.filter(col("level").isin(*LEVELS)).select(
        "level", *(metric.alias(name) for name, metric in metrics.items())
    )
    zeros = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(LEVELS))).alias("level"),
        *(col("id").alias(name) for name in metrics),
    )
    return (
        values.unionByName(zeros)
        .groupBy("level")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def count_each_level() -> list[Column]:
    """Return the aggregate expressions ``n_debug``, ``n_info``, ``n_warn`` and ``n_error``."""
    return [
        count_if(col("level") == level).alias(f"n_{level.lower()}") for level in LEVELS
    ]
