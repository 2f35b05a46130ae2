"""Ingest raw lines into the typed log table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    isnull,
    lit,
    octet_length,
    pmod,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from logsluice.functions.rows import row_count
from logsluice.functions.tokens import entry_fields
from logsluice.operators.blocks import BLOCK_KEY, block_number, deduplicate_lines
from logsluice.operators.parsing import validate_logs
from logsluice.sinks.day_table import repartition_by_day
from logsluice.sinks.line_store import TimeBounds, LineStore
from logsluice.sources.filesystem import Folder
from logsluice.sources.tables import SCHEMAS, validate_schema, literal_table

_MAX_FULL_PARTITIONS = 65_536
# In-memory row overhead, excluding the text: eight bytes per column, eight for the null bitmap, plus a host name.
_ROW_BYTES = 80


class LogWarehouse:
    """The typed log table in ``<root>/logs`` and its quarantine table in ``<root>/quarantine``.

    Each line is stored exactly once, in one of the two tables. ``logs.read()`` returns parsed entries
    that can be passed directly to any operator.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        raw_schema = SCHEMAS["log_lines"]
        self._root = Folder(spark, root)
        self.logs = LineStore(
            spark,
            f"{root}/logs",
            f"{raw_schema}, tod_ms BIGINT, level STRING, payload STRING",
        )
        self.quarantine = LineStore(
            spark, f"{root}/quarantine", f"{raw_schema}, reject_reason STRING"
        )

    def ingest(self, lines: DataFrame) -> None:
        """Append lines that are not already stored. An invalid schema raises ``SchemaError`` before any write.

        One job writes both tables. A single shuffle partitions by day and co-locates duplicates, and lines are
        parsed after the shuffle. The affected days are then compacted if they have too many small files.
        """
        lines = validate_schema(lines, "log_lines")
        new_lines, n_partitions = _assign_partitions(lines)
        if not (self.logs.is_empty() and self.quarantine.is_empty()):
            bounds = TimeBounds.of(lines)
            new_lines = self.quarantine.without_stored(
                self.logs.without_stored(new_lines, bounds), bounds
            )
        new_lines = deduplicate_lines(
            repartition_by_day(new_lines, n_partitions), within=["log_date", "part"]
        ).drop("part")
        validated = validate_logs(new_lines).withColumn(
            "sound", isnull("reject_reason")
        )
        parsed = validated.withColumns(
            {name: when(col("sound"), field) for name, field in entry_fields().items()}
        )
        with self._root.staging() as staging:
            parsed.write.partitionBy("sound", "log_date").parquet(staging.path)
            self.logs.adopt(staging.subfolder("sound=true"))
            self.quarantine.adopt(staging.subfolder("sound=false"))
        self.logs.compact()
        self.quarantine.compact()

    def ledger(self) -> DataFrame:
        """Return line counts, file counts and time ranges per ``log_date`` and ``outcome`` across both tables."""
        stored = self.logs.read().select(
            "log_date", lit("stored").alias("outcome"), "file_id", "tod_ms"
        )
        rejected = self.quarantine.read().select(
            "log_date", col("reject_reason").alias("outcome"), "file_id"
        )
        return (
            stored.unionByName(rejected, allowMissingColumns=True)
            .groupBy("log_date", "outcome")
            .agg(
                row_count().alias("n_lines"),
                count_distinct("file_id").alias("n_files"),
                F.min("tod_ms").alias("min_tod_ms"),
                F.max("tod_ms").alias("max_tod_ms"),
            )
        )


def _assign_partitions(lines: DataFrame) -> tuple[DataFrame, int]:
    """Hash each day's blocks into task-sized partitions. Return the lines with ``part``, and the partition count.

    Heavy duplication can make a block larger than a partition, so these skewed blocks are deduplicated early.
    Skewed blocks and multi-partition days each number at most ``_MAX_FULL_PARTITIONS``, which bounds both broadcasts.
    """
    spark = lines.sparkSession
    day = unix_date("log_date")
    lines = lines.select("*", block_number())
    row_bytes = zeroifnull(octet_length("line")) + _ROW_BYTES
    blocks = lines.groupBy(day.alias("day"), *BLOCK_KEY).agg(
        F.sum(row_bytes).alias("size")
    )
    day_stats = (
        blocks.groupBy("day")
        .agg(F.sum("size").alias("size"), F.max("size").alias("largest_block"))
        .collect()
    )
    target_bytes = max(
        _get_advisory_partition_bytes(spark),
        sum(row.size for row in day_stats) // _MAX_FULL_PARTITIONS,
    )

    if any(row.largest_block > target_bytes for row in day_stats):
        skewed_blocks = broadcast(
            blocks.filter(col("size") > target_bytes).select(*BLOCK_KEY)
        )
        non_skewed_lines = lines.join(skewed_blocks, BLOCK_KEY, "left_anti")
        lines = non_skewed_lines.unionByName(
            deduplicate_lines(lines.join(skewed_blocks, BLOCK_KEY, "left_semi"))
        )

    partitions_per_day = {
        row.day: math.ceil(row.size / target_bytes) for row in day_stats
    }
    large_day_rows = (
        {"day": epoch_day, "n_parts": n}
        for epoch_day, n in partitions_per_day.items()
        if n > 1
    )
    large_days = broadcast(literal_table(spark, large_day_rows, "day INT, n_parts INT"))
    part = zeroifnull(pmod(xxhash64(*BLOCK_KEY), "n_parts")).alias("part")
    assigned = lines.join(large_days, day.eqNullSafe(col("day")), "left").select(
        *lines.drop("block").columns, part
    )
    return assigned, sum(partitions_per_day.values())


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
