"""Merge the logs of all hosts into one time-ordered log per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.ordering import add_row_numbers, checkpoint_row_order
from logsluice.sources.tables import POSITION_COLUMNS

# File names contain a five-digit task number, so with more tasks they would no longer sort in order.
_MAX_FILES = 100_000


def export_merged_timeline(entries_df: DataFrame, path: str) -> DataFrame:
    """Write each day's entries, deduplicated and sorted by time, as text under ``<path>/log_date=<day>``.

    Each day is range-partitioned by time into multiple files; reading them in name order gives the merged log.
    Returns an index with each line's position and ``seq``, its line number in that log.
    """
    sort_cols = ["log_date", "tod_ms", *POSITION_COLUMNS]
    deduped_df = deduplicate_lines(
        entries_df.filter(isnotnull("log_date")).select(*sort_cols, "line")
    )
    if (
        int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_FILES
    ):
        partitioned_df = deduped_df.repartitionByRange(*sort_cols)
    else:
        partitioned_df = deduped_df.repartitionByRange(_MAX_FILES, *sort_cols)
    merged_df = checkpoint_row_order(partitioned_df.sortWithinPartitions(*sort_cols))
    # The writer always sorts by the partition column; sorting on the full key keeps it from reordering rows.
    output_df = merged_df.sortWithinPartitions("log_date", "_row").select(
        "log_date", "line"
    )
    output_df.write.partitionBy("log_date").option("maxRecordsPerFile", 0).text(path)
    return add_row_numbers(merged_df, "seq", within=["log_date"]).select(
        "log_date", "seq", *POSITION_COLUMNS, "tod_ms"
    )
