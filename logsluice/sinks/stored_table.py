"""Versioned Parquet tables, updated in numbered steps that commit atomically and idempotently.

Each attempt at a step writes to its own folder, and readers see only folders with a success
marker. An interrupted step is therefore either fully committed or invisible, and replaying a
committed step is a no-op. Folders are never renamed or overwritten, which also suits object stores.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number
from pyspark.sql.types import StructType

from logsluice.sources.filesystem import Folder, ManagedFolder
from logsluice.sources.tables import empty_table

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MANIFEST = "_manifest.json"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def has_step(self, step: int) -> bool:
        """Return whether the step has been committed."""
        return bool(self._folder.finished(f"{step:012d}-*"))

    def next_step(self) -> int:
        """Return the last committed step number plus one, or 0 for a new table."""
        committed_dirs = self._finished()
        return int(committed_dirs[-1].partition("-")[0]) + 1 if committed_dirs else 0

    def _finished(self) -> list[str]:
        return self._folder.finished("[0-9]*")

    def _attempt(self, step: int) -> ManagedFolder:
        return ManagedFolder(self._folder, f"{step:012d}")

    def _scan(self, relative_paths: Sequence[str], schema: str) -> DataFrame:
        if not relative_paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(self._folder / path for path in relative_paths)
        )


class AppendTable(_VersionedTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        return self._scan(self._finished(), self._schema)

    def append(self, step: int, df: DataFrame) -> None:
        if not self.has_step(step):
            attempt = self._attempt(step)
            _writer_without_success_marker(df).parquet(attempt.path)
            attempt.mark_finished()


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key. Partitions are read and compacted independently.

    Each partition has a base layer followed by delta layers. An upsert adds a layer to each affected
    partition, and the step's manifest lists the layers of all partitions. When a partition exceeds
    ``max_layers``, its newest layers are compacted, stopping at a layer much larger than their total size.
    This size-tiered compaction rewrites each row only a logarithmic number of times.

    Args:
        partition: Date or integer expression that must be constant for a key. Defaults to a single partition.
        combine: Aggregate expressions for the non-key columns. If set, upserts are aggregated into the existing
            row instead of replacing it, so writers do not need to read the table.
        retained_steps: Number of earlier snapshots to retain for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        partition: Column | None = None,
        combine: Sequence[Column] = (),
        max_layers: int = 16,
        retained_steps: int = 100,
    ) -> None:
        super().__init__(spark, path, schema)
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._partition = partition
        self._combine = combine
        self._max_layers = max_layers
        self._retained_steps = retained_steps
        self._written: dict[str, ManagedFolder] = {}

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default) without scanning the others."""
        layer_map = self._manifest()["layers"]
        if partitions is not None:
            layer_map = {
                name: layer_map[name]
                for name in layer_map.keys() & map(str, partitions)
            }
        return (
            self._flatten(layer_map.values())
            .filter(~col("_removed"))
            .select(*self._columns)
        )

    def note(self) -> str | None:
        """Return the note stored with the last committed step."""
        return self._manifest()["note"]

    def replace(self, step: int, df: DataFrame, note: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        if not self.has_step(step):
            self._commit(step, df.withColumn("_removed", lit(False)), {}, note)

    def upsert(
        self,
        step: int,
        df: DataFrame,
        *,
        removed: Column | None = None,
        note: str | None = None,
    ) -> None:
        """Upsert rows by key. Rows where ``removed`` is true delete their key instead."""
        if not self.has_step(step):
            df = df.withColumn("_removed", lit(False) if removed is None else removed)
            self._commit(step, df, self._manifest()["layers"], note)

    def superseded(self) -> list[str]:
        """Return the paths of folders, from any run, that no retained snapshot references.

        This instance deletes the ones it wrote. The table owner can safely delete the rest.
        """
        cutoff = self._finished()[: -self._retained_steps or None][-1:]
        if not cutoff:
            return []
        live = {
            layer.partition("/")[0]
            for layers in self._manifest(*cutoff)["layers"].values()
            for layer in layers
        }
        return [
            self._folder / name
            for name in self._folder.glob("[0-9]*")
            if [name] < cutoff and name not in live
        ]

    def _commit(
        self,
        step: int,
        df: DataFrame,
        layer_map: dict[str, list[str]],
        note: str | None,
    ) -> None:
        attempt = self._attempt(step)
        for name, layer in self._write_layers(attempt, "changes", step, df).items():
            layer_map.setdefault(name, []).append(layer)

        to_compact = {
            name: self._top_to_merge(layers)
            for name, layers in layer_map.items()
            if len(layers) > self._max_layers
        }
        if to_compact:
            # Tombstones are needed only while older layers remain, so drop them on a full compaction.
            fully_compacted = self._partition_name().isin(
                [
                    name
                    for name, layers in to_compact.items()
                    if layers == layer_map[name]
                ]
            )
            compacted_df = self._flatten(to_compact.values()).filter(
                ~(col("_removed") & fully_compacted)
            )
            for name, layers in to_compact.items():
                del layer_map[name][-len(layers) :]
            for name, layer in self._write_layers(
                attempt, "merged", step, compacted_df
            ).items():
                layer_map[name].append(layer)

        manifest_layers = {name: layers for name, layers in layer_map.items() if layers}
        attempt.write_text(
            _MANIFEST, json.dumps({"note": note, "layers": manifest_layers})
        )
        attempt.mark_finished()
        self._written[attempt.path] = attempt
        if len(self._written) > self._retained_steps:
            for path in self._written.keys() & self.superseded():
                self._written.pop(path).remove()

    def _write_layers(
        self, attempt: ManagedFolder, subdir: str, step: int, df: DataFrame
    ) -> Mapping[str, str]:
        """Write one layer per table partition in ``df`` and return the layer paths by partition."""
        partition_col = self._partition_name().alias("part")
        df = df.select(
            *self._columns,
            lit(step).cast("long").alias("_step"),
            "_removed",
            partition_col,
        )
        if self._partition is not None:
            df = df.hint("rebalance", "part")
        _writer_without_success_marker(df).partitionBy("part").parquet(attempt / subdir)
        return {
            name.partition("=")[2]: f"{attempt.name}/{name}"
            for name in attempt.glob(f"{subdir}/part=*")
        }

    def _top_to_merge(self, layers: list[str]) -> list[str]:
        sizes = [self._folder.size(layer) for layer in layers]
        count = 2
        while count < len(layers) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
            count += 1
        return layers[-count:]

    def _flatten(self, partition_layers: Iterable[list[str]]) -> DataFrame:
        """Merge layers into one row per key. Base layers hold most rows, so only their updated keys are regrouped."""
        partition_layers, schema = (
            list(partition_layers),
            f"{self._schema}, _step BIGINT, _removed BOOLEAN",
        )
        base_df = self._scan([layers[0] for layers in partition_layers], schema)
        if all(len(layers) == 1 for layers in partition_layers):
            return base_df
        delta_df = self._scan(
            [layer for layers in partition_layers for layer in layers[1:]], schema
        )
        changed_keys_df = delta_df.select(*self._key)
        if self._combine:
            versions_df = delta_df.unionByName(
                base_df.join(changed_keys_df, self._key, "left_semi")
            )
            changed_df = versions_df.groupBy(*self._key, "_removed").agg(*self._combine)
        else:
            version_rank = row_number().over(
                Window.partitionBy(*self._key).orderBy(desc("_step"))
            )
            changed_df = (
                delta_df.withColumn("_age", version_rank)
                .filter(col("_age") == 1)
                .drop("_age", "_step")
            )
        return changed_df.unionByName(
            base_df.join(changed_keys_df, self._key, "left_anti").drop("_step")
        )

    def _partition_name(self) -> Column:
        partition = lit(None) if self._partition is None else self._partition
        return coalesce(partition.cast("string"), lit(str(None)))

    def _manifest(self, step_folder: str | None = None) -> dict:
        names = [step_folder] if step_folder else self._finished()[-1:]
        return (
            json.loads(self._folder.read_text(f"{names[0]}/{_MANIFEST}"))
            if names
            else {"note": None, "layers": {}}
        )


def _writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the success marker. Tables write it themselves to work with any output committer."""
    return df.write.option(_SUCCESS_MARKER_OPTION, False)
