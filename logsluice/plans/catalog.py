"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logsluice.plans import (
    errors,
    files,
    learned,
    lines,
    live,
    previews,
    reports,
    stored,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions keyed by name and ordered by topic."""
    return {
        name: member
        for module in (
            reports,
            lines,
            summaries,
            files,
            errors,
            stored,
            previews,
            learned,
            live,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
