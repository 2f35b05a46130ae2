"""Global sorting and row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    row_number,
    spark_partition_id,
)

from logsluice.functions.rows import row_count, row_index_in_partition
from logsluice.settings import SettingError
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import checkpoint

KeyOrder = Literal["key", "length_key"]


def get_sort_columns(key: str, order: KeyOrder) -> list[Column]:
    """Return the sort expressions: the key's UTF-8 bytes, or its byte length and then its bytes."""
    if order not in ("key", "length_key"):
        raise SettingError(f"order must be 'key' or 'length_key', not {order!r}")
    return [col(key)] if order == "key" else [octet_length(key), col(key)]


def sort_report(report: DataFrame, key: str, order: KeyOrder = "key") -> DataFrame:
    """Sort a report globally by key."""
    return report.orderBy(*get_sort_columns(key, order))


def with_key_positions(report: DataFrame, key: str) -> DataFrame:
    """Add ``key_position`` and ``length_key_position``, the 1-based row numbers in the two sort orders."""
    for order in ("key", "length_key"):
        report = add_row_numbers(
            checkpoint_row_order(sort_report(report, key, order)), f"{order}_position"
        )
    return report


def checkpoint_row_order(
    sorted_df: DataFrame, segment_id: Column | None = None
) -> DataFrame:
    """Checkpoint rows in their current order so that it stays deterministic across task retries.

    The order is recorded in two helper columns for ``add_row_numbers``. Consecutive rows form
    segments, which default to the sort's partitions unless ``segment_id`` is given.
    """
    segment_id = spark_partition_id() if segment_id is None else segment_id
    return checkpoint(
        sorted_df.withColumns(
            {"_stretch": segment_id, "_row": row_index_in_partition()}
        )
    )


def add_row_numbers(
    checkpointed_df: DataFrame, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers to the output of ``checkpoint_row_order``, restarting for each ``within`` group.

    Only one count per segment and group is shuffled to compute the offsets, which are then
    broadcast. ``within`` should therefore be low-cardinality, non-null columns, such as dates.
    """
    segment_keys = [*within, "_stretch"]
    running_window = (
        Window.partitionBy(*within)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        checkpointed_df.groupBy(*segment_keys)
        .agg(row_count().alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            *segment_keys,
            (F.sum("_size").over(running_window) - col("_last_row")).alias("_offset"),
        )
    )
    joined = checkpointed_df.join(broadcast(offsets), segment_keys)
    return joined.select(
        *checkpointed_df.columns, (col("_offset") + col("_row")).alias(output_column)
    ).drop("_stretch", "_row")


def top_n_lines_per_group(
    candidates: DataFrame, group_key: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` lines per group with their rank as ``place``; ties go to the earlier position.

    Rows are deduplicated first. Spark limits each group to ``limit`` rows per task before
    shuffling by group, so a large group does not cause skew.
    """
    rank = row_number().over(
        Window.partitionBy(group_key).orderBy(*order, *POSITION_COLUMNS)
    )
    top_lines = (
        candidates.distinct().withColumn("place", rank).filter(col("place") <= limit)
    )
    return top_lines.withColumn("place", col("place").cast("long"))
