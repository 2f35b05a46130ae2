"""Reference implementations of the named queries in plain DuckDB SQL, not optimized for scale.

Tests compare each query's output with its reference SQL. The SQL reads the input tables as views
of the same name and may use the common table expressions in ``parsed_lines.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_COMMON_SQL_NAME = "parsed_lines"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
        - {_COMMON_SQL_NAME}
    )


def build_query_sql(name: str) -> str:
    """Build the full SQL statement for a query, including the shared CTEs."""
    return f"{_read_sql_file(_COMMON_SQL_NAME)}SELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
