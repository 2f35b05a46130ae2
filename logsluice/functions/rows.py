"""General-purpose row expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of the row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def row_count() -> Column:
    """Count the rows in each group."""
    return count(lit(1))


def evaluate_once(**columns: Column) -> Column:
    """Select the named columns so that each is evaluated exactly once per row.

    Spark inlines a regular column's expression into every filter that references it, and re-evaluates it
    for each row produced by a downstream join or explode. Wrapping it in a generator prevents both.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
