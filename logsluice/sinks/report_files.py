"""Read and write reports as folders of headerless delimited ``.csv`` files with a ``_SUCCESS`` marker.

Fields that are empty or contain the separator or a quote are quoted per RFC 4180, so every key
round-trips unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, split_part, when
from pyspark.sql.types import StructType

from logsluice.operators.ordering import add_row_numbers, checkpoint_row_order
from logsluice.settings import SettingError
from logsluice.sources.filesystem import Folder
from logsluice.sources.tables import empty_table
from logsluice.sources.text_logs import BYTE_ORDER_MARK

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The writer quotes keys that start with the comment character. An unquoted byte order mark would be lost on read.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "comment": BYTE_ORDER_MARK, "maxRecordsPerFile": 0}
_KEY_VALUE_SCHEMA = "report_key STRING, report_value BIGINT"
_MAX_WRITE_TASKS = 2_000
_PUBLISHING_THREADS = 8


def write_report(
    report_df: DataFrame,
    path: str,
    separator: str = ",",
    *,
    order: Sequence[Column | str] | None = None,
    num_files: int = 1,
) -> None:
    """Write a report keyed by its first column. Raise ``FileExistsError`` if the folder exists.

    Rows are hash-partitioned by key into at most ``num_files`` files. Each file is sorted by ``order``,
    which defaults to the binary order of the key.
    """
    if num_files < 1:
        raise SettingError(f"num_files must be at least 1, not {num_files}")
    folder = Folder(report_df.sparkSession, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    key_column = report_df.columns[0]
    num_files = min(num_files, _MAX_WRITE_TASKS)
    # Spark may collapse a plain repartition by key into the preceding aggregation, then coalesce its partitions.
    partitioned_df = report_df.repartitionById(
        num_files, pmod(F.hash(key_column), lit(num_files))
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*(order or [key_column]))
    partitioned_df.write.options(sep=separator, **_WRITE_OPTIONS).csv(folder.path)
    folder.mark_finished()


def read_report(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read a report folder into a DataFrame."""
    return _csv_reader(spark, schema, separator).csv(path).fillna("")


def read_report_layout(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read a report folder, adding each row's file number (``shard``) and row number (``row_in_shard``).

    Both reflect the physical file layout. Large files are still split across tasks.
    """
    shard = split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast("int")
    df = _csv_reader(spark, schema, separator).csv(path)
    df = df.select("*", shard.alias("shard"), "_metadata.file_block_start").fillna("")
    numbered_df = add_row_numbers(
        checkpoint_row_order(df, col("file_block_start")),
        "row_in_shard",
        within=["shard"],
    )
    return numbered_df.drop("file_block_start")


@dataclass(frozen=True)
class ReportFolder:
    """The output layout of one report under a shared root folder.

    Attributes:
        name: Path relative to the root, made of ``column=value`` segments that identify the report.
        separator: Delimiter between key and value.
        shortest_first: Whether to sort keys by byte length first, then in binary order.
        num_files: Maximum number of output files.
    """

    name: str
    separator: str
    shortest_first: bool = False
    num_files: int = 1


def write_report_folders(
    df: DataFrame, root: str, folders: Mapping[int, ReportFolder]
) -> None:
    """Write multiple reports with one Spark job per separator. Raise ``FileExistsError`` if any folder exists.

    ``df`` must contain ``report_key``, ``report_value`` and ``slot`` (a key of ``folders``), and is scanned once
    per separator. Each folder is staged, moved into place and only then given a success marker.
    """
    target = Folder(df.sparkSession, root)
    for folder in folders.values():
        if target.exists(folder.name):
            raise FileExistsError(target / folder.name)
    for separator in sorted({folder.separator for folder in folders.values()}):
        folder_group = {
            slot: folder
            for slot, folder in folders.items()
            if folder.separator == separator
        }
        with target.staging() as staging, ThreadPoolExecutor(
            _PUBLISHING_THREADS
        ) as pool:
            writer = _arranged_in_files(df, folder_group).write.partitionBy("slot")
            writer.options(sep=separator, **_WRITE_OPTIONS).csv(staging.path)
            list(
                pool.map(
                    partial(_publish_report, staging, target),
                    folder_group.keys(),
                    folder_group.values(),
                )
            )


def read_report_folders(
    spark: SparkSession, root: str, folders: Sequence[ReportFolder], name_columns: str
) -> DataFrame:
    """Read multiple reports, returning their partition columns, ``report_key`` and ``report_value``."""
    root_folder = Folder(spark, root)
    report_dfs = [empty_table(spark, f"{name_columns}, {_KEY_VALUE_SCHEMA}")]
    for separator in sorted({folder.separator for folder in folders}):
        paths = [
            root_folder / folder.name
            for folder in folders
            if folder.separator == separator
        ]
        reader = _csv_reader(spark, f"{_KEY_VALUE_SCHEMA}, {name_columns}", separator)
        report_dfs.append(reader.option("basePath", root_folder.path).csv(paths))
    return reduce(DataFrame.unionByName, report_dfs).fillna("", ["report_key"])


def _csv_reader(spark: SparkSession, schema: StructType | str, separator: str):
    return spark.read.schema(schema).options(
        sep=separator, mode="FAILFAST", **_CSV_OPTIONS
    )


def _arranged_in_files(df: DataFrame, folders: Mapping[int, ReportFolder]) -> DataFrame:
    """Filter to the given reports, hash each into at most ``num_files`` partitions and sort within partitions."""
    layout_entries = ", ".join(
        f"{slot}, named_struct('num_files', {min(folder.num_files, _MAX_WRITE_TASKS)}, "
        f"'shortest_first', {folder.shortest_first})"
        for slot, folder in folders.items()
    )
    layout = expr(f"try_element_at(map({layout_entries}), slot)")
    max_files = max(folder.num_files for folder in folders.values())
    num_tasks = min(
        max(max_files, df.sparkSession.sparkContext.defaultParallelism),
        _MAX_WRITE_TASKS,
    )
    partition_id = (
        col("slot") + pmod(F.hash("report_key"), layout["num_files"])
    ) % num_tasks
    key_length = when(layout["shortest_first"], octet_length("report_key"))
    return (
        df.filter(layout.isNotNull())
        .repartitionById(num_tasks, partition_id.cast("int"))
        .sortWithinPartitions("slot", key_length, "report_key")
        .select("slot", "report_key", "report_value")
    )


def _publish_report(
    staging: Folder, root: Folder, slot: int, folder: ReportFolder
) -> None:
    """Move a staged report into place. An empty report has no staged output, so it gets an empty part file."""
    staged_dir = f"slot={slot}"
    if not staging.exists(staged_dir):
        staging.write_text(f"{staged_dir}/part-00000.csv", "")
    root.adopt(staging / staged_dir, folder.name)
    root.mark_finished(folder.name)
