"""I/O for plain and compressed text log files."""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, when

from logsluice.functions.rows import evaluate_once, row_index_in_partition
from logsluice.sources.filesystem import arrow_uri

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CHUNK_BYTES = 1 << 20
_ARCHIVES_PER_TASK = 16


def read_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a file, folder tree or glob into ``file_path`` and ``line`` columns, one row per line.

    The compression codec is inferred from the extension, and names starting with ``_`` or ``.`` are skipped.
    Lines end with LF, CRLF or CR. A leading byte order mark is dropped, and invalid UTF-8 is replaced
    with U+FFFD. Plain and bzip2 files are splittable; each gzip file is read by a single task.
    Corrupt archives raise an error.
    """
    raw_df = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False
    ).text(path)
    _verify_bzip2(
        spark, [uri for uri in raw_df.inputFiles() if uri.lower().endswith(".bz2")]
    )
    return raw_df.select(
        col("_metadata.file_path"), make_valid_utf8("value").alias("line")
    )


def write_logs(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files that round-trip through ``read_logs``.

    Nulls are written as empty lines. The write fails if the folder already exists.
    """
    line = col("line")
    # Readers strip a byte order mark (BOM) at the start of a file, so double it if the first line has one.
    has_leading_bom = (row_index_in_partition() == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_line = when(has_leading_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines_df.select(evaluate_once(line=line)).select(escaped_line).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def _verify_bzip2(spark: SparkSession, uris: list[str]) -> None:
    """Verify each bzip2 archive by fully decompressing it in chunks on the executors.

    Spark's reader scans for block markers, so it silently truncates corrupt archives. The task is
    self-contained, so executors do not need this package installed.
    """

    def verify_stream(stream: pa.NativeFile) -> None:
        decompressor = None
        while data := stream.read(_CHUNK_BYTES):
            while data or (decompressor and not decompressor.needs_input):
                decompressor = decompressor or bz2.BZ2Decompressor()
                decompressor.decompress(data, _CHUNK_BYTES)
                data, decompressor = (
                    (decompressor.unused_data, None)
                    if decompressor.eof
                    else (b"", decompressor)
                )
        if decompressor:
            raise EOFError("the data end before the end-of-stream marker")

    def verify_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                filesystem, path = fs.FileSystem.from_uri(uri)
                with filesystem.open_input_stream(path, compression=None) as stream:
                    try:
                        verify_stream(stream)
                    except (EOFError, OSError) as error:
                        raise OSError(
                            f"cannot read the archive {uri}: {error!r}"
                        ) from error
            yield batch

    if uris:
        num_tasks = max(
            len(uris) // _ARCHIVES_PER_TASK,
            min(len(uris), spark.sparkContext.defaultParallelism),
        )
        archives_df = spark.createDataFrame(
            pa.table({"uri": list(map(arrow_uri, uris))})
        ).repartition(num_tasks)
        archives_df.mapInArrow(verify_archives, "uri STRING").write.format("noop").mode(
            "append"
        ).save()
