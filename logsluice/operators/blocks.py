"""Split log files into byte-offset blocks, the unit by which their lines are grouped.

A single file may be far too large for one task, and a single line may have any number of duplicates.
Blocks avoid both kinds of skew: each holds at most ``block_bytes`` distinct offsets, and duplicates are
merged map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    inline,
    sort_array,
    struct,
    zeroifnull,
)

from logsluice.functions.rows import evaluate_once

BLOCK_KEY = ["file_id", "block"]
BLOCK_BYTES = 256 * 1024


def block_number(block_bytes: int = BLOCK_BYTES) -> Column:
    """Return the index of the ``block`` in which a line starts within its file."""
    # Downstream joins infer no null filters on a non-nullable key, so all consumers can reuse one shuffle.
    return zeroifnull(floor(col("byte_offset") / block_bytes)).alias("block")


def group_into_blocks(
    lines: DataFrame,
    fields: Sequence[Column | str],
    block_bytes: int = BLOCK_BYTES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Collect line offsets and ``fields`` into a sorted, deduplicated ``rows`` array per ``file_id`` and ``block``.

    ``within`` lists additional grouping columns.
    """
    row = evaluate_once(row=struct("byte_offset", *fields))
    rows = lines.select(*within, "file_id", block_number(block_bytes), row)
    return rows.groupBy(*within, *BLOCK_KEY).agg(
        sort_array(collect_set("row")).alias("rows")
    )


def file_block_window() -> WindowSpec:
    """Return a window partitioned by file and ordered by block, for use on per-block summary rows."""
    return Window.partitionBy("file_id").orderBy("block")


def preceding_blocks_window() -> WindowSpec:
    """Return ``file_block_window`` with its frame limited to the blocks before the current one."""
    return file_block_window().rowsBetween(Window.unboundedPreceding, -1)


def deduplicate_lines(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows at each file position.

    Unlike ``distinct``, this keeps adjacent lines of a file together and in order, which improves
    compression and later partial aggregation by file or host. Input that is already partitioned by the
    ``within`` columns is not shuffled again.
    """
    value_cols = [
        name
        for name in lines.columns
        if name not in (*within, "file_id", "byte_offset")
    ]
    return (
        group_into_blocks(lines, value_cols, within=within)
        .select(*within, "file_id", inline("rows"))
        .select(*lines.columns)
    )
