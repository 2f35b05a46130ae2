"""Unpack and read uploaded log files stored in a binary column, one file per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    substring_index,
    when,
)

from logsluice.sources.filesystem import Folder, arrow_uri
from logsluice.sources.text_logs import read_logs

# File names that are safe on any file system and imply no codec other than gzip or bzip2.
_SAFE_FILE_NAME_REGEX = r"^[A-Za-z0-9][\w .()-]{0,200}[.](log|txt|gz|bz2)\z"


def unpack_uploads(uploads_df: DataFrame, path: str) -> None:
    """Write each upload, byte for byte, to ``<path>/<bucket>/upload-<upload_id>/<file_name>``.

    Files are written on the executors. Empty uploads are skipped, as are hidden files, which readers
    ignore. File names are untrusted input, so unsafe ones are replaced with a fallback name. Hash buckets
    keep folders small and let Spark list them in parallel. Raise ``FileExistsError`` if ``path`` exists.
    """
    spark = uploads_df.sparkSession
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    listing_threshold = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    )
    num_buckets = max(listing_threshold + 1, 2 * spark.sparkContext.defaultParallelism)

    file_name = col("file_name")
    fallback_name = concat(
        lit("upload.log"), regexp_extract(file_name, r"[.](gz|bz2)\z", 0)
    )
    files_df = uploads_df.filter(
        (octet_length("file_bytes") > 0) & ~file_name.rlike("^[_.]")
    ).select(
        format_string(
            "%d/upload-%d", pmod(F.hash("upload_id"), lit(num_buckets)), "upload_id"
        ).alias("parent"),
        when(file_name.rlike(_SAFE_FILE_NAME_REGEX), file_name)
        .otherwise(fallback_name)
        .alias("name"),
        "file_bytes",
    )
    if len(uploads_df.inputFiles()) < spark.sparkContext.defaultParallelism:
        # Creating a file is much slower than reading its row, so don't let the input file count limit parallelism.
        files_df = files_df.repartition("parent")
    files_df.mapInArrow(_make_file_writer(folder.path), "parent STRING").write.format(
        "noop"
    ).mode("append").save()
    folder.mark_finished()


def read_uploads(uploads_df: DataFrame, path: str) -> DataFrame:
    """Unpack the uploads into the new folder ``path`` and read them as ``upload_id`` and ``line`` columns."""
    unpack_uploads(uploads_df, path)
    upload_dir = substring_index(substring_index("file_path", "/", -2), "/", 1)
    upload_id = substring_index(upload_dir, "upload-", -1).cast("long")
    return read_logs(uploads_df.sparkSession, path).select(
        upload_id.alias("upload_id"), "line"
    )


def _make_file_writer(hadoop_uri: str) -> Callable[[Iterator], Iterator]:
    """Return a self-contained ``mapInArrow`` file writer, so executors do not need this package installed."""
    uri = arrow_uri(quote(hadoop_uri, safe=":/@"))

    def write_files(batches: Iterator) -> Iterator:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for parent, name, content in zip(*batch.columns):
                filesystem.create_dir(f"{root}/{parent}")
                # Write to a hidden temporary file first, so a failed task never exposes a partial file.
                temp_path = f"{root}/{parent}/.{uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{parent}/{name}")
            yield batch.select(["parent"])

    return write_files
