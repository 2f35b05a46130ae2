"""Helpers for building small test inputs and comparing results. All log text in the tests is synthetic."""

import re
from collections import namedtuple
from datetime import date, datetime, time, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logsluice.operators.parsing import parse_entries
from logsluice.plans.sql import build_query_sql
from logsluice.settings import DEFAULT_PATTERN
from logsluice.sources.tables import SCHEMAS, empty_table, table_path

HIT = "ae1bf2cg3A5fB6g"
DAY = date(2025, 3, 9)
NOON = datetime(2025, 3, 9, 12)

Line = namedtuple("Line", "file_id byte_offset host log_date collected_at line")
Fields = namedtuple("Fields", "tod_ms level payload is_entry")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def instance(index):
    """Return a match of the default pattern. For indexes below 26^4, results are unique and sort in index order."""
    letters = [chr(ord("A") + index // 26**power % 26) for power in (3, 2, 1, 0)]
    return "".join(f"{letter}5f" for letter in letters) + "ae0"


def entry(moment, level="ERROR", message=HIT):
    """Format a well-formed log line; ``moment`` is a time string or a datetime."""
    time_str = (
        moment if isinstance(moment, str) else moment.time().isoformat("milliseconds")
    )
    return f"{time_str} [main] {level:5} - {message}"


def make_log_file_rows(texts, file_id=1, host="alpha", log_date=DAY, collected_at=NOON):
    """Build the ``log_lines`` rows for a single file containing ``texts``."""
    lines, offset = [], 0
    for text in texts:
        lines.append(Line(file_id, offset, host, log_date, collected_at, text))
        offset += len((text or "lost").encode()) + 1
    return lines


def to_arrow_table(rows, schema):
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return (
        spark.createDataFrame(to_arrow_table(rows, schema), schema)
        if rows
        else empty_table(spark, schema)
    )


def make_table_df(spark, rows, table_name="log_lines"):
    return make_df(spark, rows, SCHEMAS[table_name])


def make_entries_df(spark, lines):
    return parse_entries(make_table_df(spark, lines))


def write_parquet(path, rows, table_name="log_lines"):
    pq.write_table(to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet(
            table_path(data_dir, table_name),
            rows_by_table.get(table_name, []),
            table_name,
        )
    return str(data_dir)


def read_table(data_dir, table_name):
    """Read a table's rows as named tuples."""
    table = pq.read_table(table_path(data_dir, table_name))
    row_type = namedtuple(table_name, table.column_names)
    return [row_type(**values) for values in table.to_pylist()]


def fields(line):
    """Parse a log line in pure Python, as a reference for the Spark parser."""
    if line is None:
        return Fields(None, None, None, False)
    tokens = line.rstrip(" ").split(" ")
    tod_ms = None
    if re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}", tokens[0], re.ASCII):
        since_midnight = (
            datetime.combine(date.min, time.fromisoformat(tokens[0])) - datetime.min
        )
        tod_ms = since_midnight // timedelta(milliseconds=1)
    level = tokens[2] if len(tokens) > 2 else None
    return Fields(tod_ms, level, tokens[-1], tod_ms is not None and level is not None)


def reference_entries(data_dir):
    """Return each well-formed ``log_lines`` row paired with its parsed fields."""
    parsed_rows = ((row, fields(row.line)) for row in read_table(data_dir, "log_lines"))
    return [(row, parsed) for row, parsed in parsed_rows if parsed.is_entry]


def find_java_matches(payload, pattern=DEFAULT_PATTERN):
    """Find matches using Java regex semantics, where ``$`` also matches before any final line terminator."""
    emulated_pattern = pattern.replace("$", r"(?=[\x85\u2028\u2029]?\Z)")
    return [match.group() for match in re.finditer(emulated_pattern, payload, re.ASCII)]


def utf16_length(text):
    return len(text.encode("utf-16-be")) // 2


def run_reference_sql(query_name, data_dir):
    """Run a query's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        result = connection.sql(build_query_sql(query_name))
        return list(result.columns), result.fetchall()


def assert_rows_equal(actual_df, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring row order and float rounding error."""

    def sort_key(row):
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    def to_approx_row(row):
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert sorted(map(tuple, actual_df.collect()), key=sort_key) == list(
        map(to_approx_row, sorted(expected, key=sort_key))
    )


def read_file_lines(directory, suffix=".csv"):
    """Return a list of lines for each file ending in ``suffix``, ordered by file name."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(directory.glob(f"*{suffix}"))
    ]


def snapshot_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time, so tests can check that nothing changed."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a crash."""


def inject_failure(monkeypatch, target, method_name, call=1):
    """Patch a method to raise ``Stopped`` instead of running on call number ``call``; other calls run normally."""
    original, calls = getattr(target, method_name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(None)
        if len(calls) == call:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_on_nth_call)
