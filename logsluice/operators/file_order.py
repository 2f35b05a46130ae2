"""Operators that depend on the order of lines in their file.

A single file may be far too large for one task, so no window here spans all of a file's lines. Files
are split into byte-offset blocks instead. One shuffle groups, deduplicates and sorts each block,
blocks are processed independently, and file-level windows run only over small per-block summaries to
handle block boundaries. Duplicate lines count once throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    arrays_zip,
    col,
    concat,
    count_if,
    desc,
    element_at,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    nullifzero,
    octet_length,
    posexplode,
    reverse,
    size,
    struct,
    when,
)

from logsluice.functions import patterns, tokens
from logsluice.operators.blocks import (
    BLOCK_KEY,
    BLOCK_BYTES,
    file_block_window,
    preceding_blocks_window,
    group_into_blocks,
)
from logsluice.settings import DEFAULT_PATTERN, Settings
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize


def log_time_bounds(
    entries: DataFrame, settings: Settings, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each file's entry count, first and last entry times, and number of backward time jumps.

    ``covers_range`` indicates whether the first and last times span the time range in ``settings``.
    """
    times = col("times")
    summaries = (
        group_into_blocks(entries, ["tod_ms"], block_bytes)
        .withColumn("times", col("rows.tod_ms"))
        .select(
            *BLOCK_KEY,
            size(times).alias("n"),
            times[0].alias("first"),
            element_at(times, -1).alias("last"),
            size(
                F.filter(times, lambda time, index: time < get(times, index - 1))
            ).alias("steps_within"),
        )
    )
    is_boundary_out_of_order = col("first") < lag("last").over(file_block_window())
    first_time = min_by("first", "block")
    last_time = max_by("last", "block")
    return (
        summaries.withColumn("step_between", is_boundary_out_of_order)
        .groupBy("file_id")
        .agg(
            F.sum("n").alias("n_entries"),
            first_time.alias("first_tod_ms"),
            last_time.alias("last_tod_ms"),
            (F.sum("steps_within") + count_if("step_between")).alias("n_backsteps"),
            ((first_time <= settings.start_ms) & (last_time >= settings.end_ms)).alias(
                "covers_range"
            ),
        )
    )


def collection_gaps(
    lines: DataFrame, files: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the byte ranges of each listed file that no collected line covers; ``gap_end`` is exclusive."""
    return _find_coverage_gaps(
        lines.filter(isnotnull("line")).select(*POSITION_COLUMNS, _line_end_offset()),
        files,
        block_bytes,
    )


def gaps_after_repair(
    lines: DataFrame,
    refetched: DataFrame,
    files: DataFrame,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute ``collection_gaps`` on each position's latest version, using the stored raw log's precedence.

    The text of collected lines is reduced to an end offset before the shuffle. Only refetched lines keep their
    text, which breaks ties among them.
    """

    def to_versions(df: DataFrame, timestamp_col: str, is_collected: bool) -> DataFrame:
        text = when(lit(not is_collected), col("line")).alias("text")
        sort_keys = (
            col(timestamp_col).alias("read_at"),
            lit(is_collected).alias("is_collected"),
            text,
        )
        return df.select(
            *POSITION_COLUMNS, struct(*sort_keys, _line_end_offset()).alias("version")
        )

    versions = to_versions(lines, "collected_at", True).union(
        to_versions(refetched.dropna(subset="line"), "fetched_at", False)
    )
    latest = versions.groupBy(*POSITION_COLUMNS).agg(
        F.max("version")["end"].alias("end")
    )
    return _find_coverage_gaps(latest.filter(isnotnull("end")), files, block_bytes)


def _line_end_offset() -> Column:
    return (col("byte_offset") + octet_length("line") + 1).alias("end")


def _find_coverage_gaps(
    covered_ranges: DataFrame, files: DataFrame, block_bytes: int
) -> DataFrame:
    file_sizes = files.filter(col("size_bytes") > 0).select("file_id", "size_bytes")
    # A zero-length sentinel range at the end of each file lets missing trailing bytes be found like any other gap.
    eof_sentinels = file_sizes.select("file_id", "size_bytes", "size_bytes")
    ranges = group_into_blocks(
        covered_ranges.union(eof_sentinels), ["end"], block_bytes
    ).select(
        *BLOCK_KEY, size("rows").alias("n"), posexplode("rows").alias("index", "row")
    )

    start = col("row.byte_offset")
    end = col("row.end")
    prev_max_end = col("reach")
    preceding_rows_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # ``reach`` is the maximum end offset of the preceding lines in the block. Only a block's first and last
    # lines, and lines that start beyond that offset, can border a gap or affect later blocks.
    boundary_rows = materialize(
        ranges.withColumn("reach", F.max(end).over(preceding_rows_window))
        .filter(
            prev_max_end.isNull()
            | (start > prev_max_end)
            | (col("index") == col("n") - 1)
        )
        .select(
            *BLOCK_KEY,
            start.alias("start"),
            prev_max_end,
            greatest(prev_max_end, end).alias("new_reach"),
        )
    )
    preceding_coverage = (
        boundary_rows.groupBy(*BLOCK_KEY)
        .agg(F.max("new_reach").alias("block_reach"))
        .select(
            *BLOCK_KEY,
            F.max("block_reach").over(preceding_blocks_window()).alias("carried_reach"),
        )
        .join(file_sizes, "file_id")
    )
    gaps = boundary_rows.join(preceding_coverage, BLOCK_KEY).select(
        "file_id",
        greatest(prev_max_end, "carried_reach", lit(0)).alias("gap_start"),
        least("start", "size_bytes").alias("gap_end"),
    )
    missing_bytes = col("gap_end") - col("gap_start")
    return gaps.withColumn("missing_bytes", missing_bytes).filter(missing_bytes > 0)


def error_context_lines(
    lines: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    radius: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every line within ``radius`` lines of an ERROR hit, with its ``distance`` to the nearest one."""
    is_error_hit = (
        (tokens.entry_level() == "ERROR")
        & tokens.is_entry()
        & patterns.is_hit(pattern, tokens.payload())
    )
    blocks = group_into_blocks(
        lines.filter(isnotnull("line")),
        ["line", is_error_hit.alias("is_target")],
        block_bytes,
    )
    hit_flags = col("rows.is_target")
    n_rows = size("rows")

    # ERROR hits outside the block are indexed relative to the block's first line.
    block_start_index = F.sum("n").over(file_block_window()) - col("n")
    following_blocks_window = Window.partitionBy("file_id").orderBy(desc("block"))
    following_blocks_window = following_blocks_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_block_hits = (
        blocks.select(
            *BLOCK_KEY,
            n_rows.alias("n"),
            (nullifzero(array_position(hit_flags, True)) - 1).alias("first"),
            (n_rows - nullifzero(array_position(reverse(hit_flags), True))).alias(
                "last"
            ),
        )
        .withColumn("base", block_start_index)
        .select(
            *BLOCK_KEY,
            (
                F.max(col("base") + col("last")).over(preceding_blocks_window())
                - col("base")
            ).alias("before"),
            (
                F.min(col("base") + col("first")).over(following_blocks_window)
                - col("base")
            ).alias("after"),
        )
    )

    # Zip the rows with shifted copies of the flags to give each row its neighbours' flags within the block.
    offsets = range(-radius, radius + 1)
    padded_flags = concat(array_repeat(lit(False), radius), hit_flags)
    shifted_flags = (
        F.slice(padded_flags, 1 + radius + offset, n_rows).alias(f"step{offset}")
        for offset in offsets
    )
    index, zipped = col("index"), col("zipped")
    in_block_distances = (
        when(zipped[f"step{offset}"], abs(offset)) for offset in offsets
    )
    distance = least(*in_block_distances, index - col("before"), col("after") - index)
    return (
        blocks.join(cross_block_hits, BLOCK_KEY)
        .select(
            "file_id",
            "before",
            "after",
            posexplode(arrays_zip("rows", *shifted_flags)).alias("index", "zipped"),
        )
        .filter(distance <= radius)
        .select(
            "file_id",
            "zipped.rows.byte_offset",
            "zipped.rows.line",
            distance.cast("int").alias("distance"),
        )
    )
