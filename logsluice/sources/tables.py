"""Input tables and their declared schemas. Each is stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per delivered line. Delivery is at-least-once: rows with the same position are exact duplicates.
    "log_lines": (
        "file_id BIGINT, byte_offset BIGINT, host STRING, log_date DATE, "
        "collected_at TIMESTAMP_NTZ, line STRING"
    ),
    # A file listing of the log folders.
    "log_files": (
        "file_id BIGINT, file_path STRING, host STRING, app STRING, log_date DATE, "
        "size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
    ),
    # Lines refetched from corrupt byte ranges of files.
    "refetched_lines": (
        "file_id BIGINT, byte_offset BIGINT, host STRING, log_date DATE, "
        "fetched_at TIMESTAMP_NTZ, line STRING"
    ),
    # Complete log files uploaded for analysis.
    "log_uploads": "upload_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, file_bytes BINARY",
    # Outage tickets.
    "incidents": (
        "incident_id BIGINT, host STRING, opened_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, severity STRING"
    ),
    # Archived report files from earlier runs.
    "report_archive": (
        "run_id BIGINT, host STRING, log_date DATE, report_mode INT, "
        "finished_at TIMESTAMP_NTZ, report_lines ARRAY<STRING>"
    ),
    # User report requests, with raw, unparsed settings.
    "report_requests": (
        "request_id BIGINT, log_date DATE, report_mode INT, regex STRING, "
        "interval_minutes STRING, start_time STRING, end_time STRING, num_files STRING"
    ),
    # Regular expressions that users monitor the logs for.
    "search_patterns": "pattern_id BIGINT, title STRING, regex STRING",
}

# The composite key that identifies a line.
POSITION_COLUMNS = ("file_id", "byte_offset")


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def validate_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the declared columns of ``table_name``, or raise ``SchemaError`` listing every mismatch."""
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"not a {table_name} table: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small parameter DataFrame. Rows are embedded in the query plan to avoid starting a Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def iter_row_batches(params_df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield job parameter rows in batches of ``batch_size`` without collecting the whole DataFrame."""
    rows = params_df.toLocalIterator()
    while batch := list(islice(rows, batch_size)):
        yield batch
