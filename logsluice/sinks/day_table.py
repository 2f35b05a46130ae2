"""A Parquet table partitioned by day, with incremental loads and partition pruning on read."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, explode, floor, sequence

from logsluice.settings import DAY_MS
from logsluice.sources.filesystem import Folder, ManagedFolder
from logsluice.sources.tables import empty_table
from logsluice.sources.workspace import materialize

logger = logging.getLogger(__name__)

SUPERSEDED_MARKER = "_superseded"

_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REPLACES = "_replaces"


def repartition_by_day(df: DataFrame, num_parts: int = 0) -> DataFrame:
    """Rebalance by day before writing, so the file count is roughly days + tasks rather than days * tasks.

    Adaptive query execution (AQE) splits skewed days, unless a downstream aggregation relies on this partitioning.
    In that case, the caller must pre-split the days with a ``part`` column, into ``num_parts`` parts in total.
    """
    if num_parts:
        # Use twice as many partitions as parts to reduce hash collisions. AQE coalesces the small ones.
        return df.hint("rebalance", 2 * num_parts, "log_date", "part")
    return df.hint("rebalance", "log_date")


class DayTable:
    """A single-writer table laid out as ``log_date=<day>/load=<id>`` and readable as plain Parquet.

    Obsolete loads are deleted if this instance wrote them. Loads from earlier runs are moved
    to the ``_superseded`` subfolder instead, for the table owner to clean up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._own_loads: dict[str, ManagedFolder] = {}
        self._grown_days: set[str] = set()

    def is_empty(self) -> bool:
        return not self._day_folders()

    def days(self) -> list[date | None]:
        partition_values = (name.partition("=")[2] for name in self._day_folders())
        return [
            None if value == _NULL_DATE_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        partition_dirs = self._day_folders()
        if days is not None:
            partition_dirs = sorted(
                set(map(_day_partition_dir, days)).intersection(partition_dirs)
            )
        if not partition_dirs:
            return empty_table(self._spark, self._schema)
        replaced_load_ids = [
            name.rpartition("=")[2] for name in self._replaced_loads(partition_dirs)
        ]
        return (
            self._scan(partition_dirs)
            .filter(~col("load").isin(replaced_load_ids))
            .drop("load")
        )

    def read_near(
        self, df: DataFrame, join_keys: Sequence[str], tolerance_ms: int
    ) -> DataFrame:
        """Read stored rows that match a row of ``df`` on ``join_keys`` and are within ``tolerance_ms`` of its ``ts_ms``.

        Timestamps are compared in buckets of that width, so rows slightly outside the tolerance may be included.
        """
        ts_ms = col("ts_ms")

        def explode_buckets(width_ms: int) -> Column:
            return explode(
                sequence(
                    floor((ts_ms - tolerance_ms) / width_ms),
                    floor((ts_ms + tolerance_ms) / width_ms),
                )
            )

        epoch_days_df = df.select(explode_buckets(DAY_MS).alias("day")).distinct()
        days = [
            day for (day,) in epoch_days_df.select(date_from_unix_date("day")).collect()
        ]
        buckets_df = materialize(
            df.select(
                *join_keys, explode_buckets(tolerance_ms).alias("cell")
            ).distinct()
        )
        stored_df = self.read(days).withColumn("cell", floor(ts_ms / tolerance_ms))
        return stored_df.join(buckets_df, [*join_keys, "cell"], "left_semi").drop(
            "cell"
        )

    def append(self, df: DataFrame) -> None:
        with self._folder.staging() as staging:
            repartition_by_day(df).write.partitionBy("log_date").parquet(staging.path)
            self.adopt(staging)

    def adopt(self, staging: Folder) -> None:
        """Move staged data, already partitioned by ``log_date``, into the table.

        An interruption may leave only some files visible, but never a partial file. Appending in place
        would also commit leftover task output from a crashed writer.
        """
        for partition_dir in staging.glob("log_date=*"):
            self._add_load(partition_dir, staging / partition_dir)
            self._grown_days.add(partition_dir)

    def compact(
        self, max_small_loads: int = 8, small_load_bytes: int = 128 * 1024**2
    ) -> None:
        """Compact each partition that has new data and too many small loads, invalidating earlier reads of it.

        The compacted load is published in a single rename along with a list of the loads it replaces, which
        ``read`` then skips. An interruption at any point therefore cannot lose or duplicate rows.
        """
        while self._grown_days:
            day_dir = self._grown_days.pop()
            self._retire(self._replaced_loads([day_dir]))
            loads = self._folder.glob(f"{day_dir}/load=*")
            if len(loads) <= max_small_loads:
                continue
            small_loads = [
                load for load in loads if self._folder.size(load) < small_load_bytes
            ]
            if len(small_loads) > max_small_loads:
                with self._folder.staging() as staging:
                    self._scan(small_loads).drop("log_date", "load").hint(
                        "rebalance"
                    ).write.parquet(staging / day_dir)
                    staging.write_text(f"{day_dir}/{_REPLACES}", "\n".join(small_loads))
                    self._add_load(day_dir, staging / day_dir)
                self._retire(small_loads)

    def drop(self, days: Iterable[date | None]) -> None:
        """Remove all rows for the given days from the table."""
        for partition_dir in map(_day_partition_dir, days):
            self._retire(self._replaced_loads([partition_dir]))
            self._retire(self._folder.glob(f"{partition_dir}/load=*"))

    def _add_load(self, day: str, source_path: str) -> None:
        load = ManagedFolder(self._folder, f"{day}/load=n")
        self._folder.adopt(source_path, load.name)
        self._own_loads[load.name] = load

    def _retire(self, loads: Iterable[str]) -> None:
        for load in loads:
            if load in self._own_loads:
                self._own_loads.pop(load).remove()
            else:
                self._folder.adopt(self._folder / load, f"{SUPERSEDED_MARKER}/{load}")
                logger.warning(
                    "%s is no longer needed and can be removed",
                    self._folder / f"{SUPERSEDED_MARKER}/{load}",
                )

    def _replaced_loads(self, partition_dirs: Sequence[str]) -> list[str]:
        """Return the superseded loads left in these partitions by an interrupted compaction."""
        load_glob = f"{{{','.join(partition_dirs)}}}/load=*"
        manifests = self._folder.glob(f"{load_glob}/{_REPLACES}")
        replaced = {
            load for name in manifests for load in self._folder.read_text(name).split()
        }
        return (
            sorted(replaced.intersection(self._folder.glob(load_glob)))
            if replaced
            else []
        )

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, load STRING").option(
            "basePath", self._folder.path
        )
        return reader.parquet(*(self._folder / path for path in relative_paths))

    def _day_folders(self) -> list[str]:
        return self._folder.glob("log_date=*")


def _day_partition_dir(day: date | None) -> str:
    return f"log_date={day or _NULL_DATE_PARTITION}"
