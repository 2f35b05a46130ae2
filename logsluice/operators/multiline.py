"""Assemble multiline log entries, such as an error with its stack trace.

An entry consists of a well-formed *head* line and all following lines in the file up to the next head.
Lines before a file's first head form one entry with a null level. Duplicate rows are counted once.

Each file block is split into fragments before every head. Most fragments are complete entries and need
no further shuffle. Only *boundary* fragments (a block's last, and its first if that has no head) can be
part of a longer entry, and only their positions and levels are shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from logsluice.functions import tokens
from logsluice.functions.rows import evaluate_once, row_count
from logsluice.operators.blocks import BLOCK_KEY, BLOCK_BYTES, group_into_blocks
from logsluice.sources.tables import POSITION_COLUMNS

_EXCEPTION_LINE = r"^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|\z)"


def assemble_multiline_entries(
    lines: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per entry with its position, ``level``, ``n_lines`` and concatenated ``entry_text``."""
    # Filter nulls up front: the join below would infer this filter on one side only, preventing shuffle reuse.
    blocks = group_into_blocks(
        _with_head_level(lines.filter(isnotnull("file_id"))),
        ["level", "line"],
        block_bytes,
    )
    summary_exprs = [
        size("piece").cast("long").alias("n_lines"),
        array_join("piece.line", "\n").alias("entry_text"),
    ]
    sorted_texts = sort_array(collect_list(struct("piece_offset", "entry_text")))[
        "entry_text"
    ]
    entry_key = struct("byte_offset", "level")
    assignments = _assign_fragments_to_entries(
        _split_into_fragments(blocks, [], edges=True).withColumn(
            "has_head", isnotnull("level")
        )
    )
    continuations = assignments.filter(~col("has_head")).select(
        *BLOCK_KEY, entry_key.alias("continued")
    )
    merged_entries = (
        _split_into_fragments(blocks, summary_exprs, edges=True)
        .join(continuations, BLOCK_KEY, "left")
        .withColumn(
            "entry", when(isnull("level"), col("continued")).otherwise(entry_key)
        )
        .withColumnRenamed("byte_offset", "piece_offset")
        .groupBy("file_id", "entry.byte_offset", "entry.level")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            array_join(sorted_texts, "\n").alias("entry_text"),
        )
    )
    return merged_entries.unionByName(
        _split_into_fragments(blocks, summary_exprs, edges=False).drop("block")
    )


def exception_root_causes(
    lines: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count ERROR entries and their files by the first and the last exception in their stack trace."""
    relevant_lines = _with_head_level(lines).filter(
        isnotnull("level") | col("line").rlike(_EXCEPTION_LINE)
    )
    exception_name = when(
        isnull("level"), regexp_extract("line", _EXCEPTION_LINE, 1)
    ).alias("name")
    blocks = group_into_blocks(relevant_lines, ["level", exception_name], block_bytes)

    # Every non-head row has an exception name, so a fragment's first exception is in its first two rows.
    summary_exprs = [
        coalesce(get("piece", 0)["name"], get("piece", 1)["name"]).alias("thrown"),
        element_at("piece", -1)["name"].alias("root_cause"),
    ]
    exception_offset = when(isnotnull("thrown"), col("piece_offset"))
    merged_entries = (
        _assign_fragments_to_entries(
            _split_into_fragments(blocks, summary_exprs, edges=True)
        )
        .groupBy(*POSITION_COLUMNS, "level")
        .agg(
            min_by("thrown", exception_offset).alias("thrown"),
            max_by("root_cause", exception_offset).alias("root_cause"),
        )
    )
    return (
        merged_entries.unionByName(
            _split_into_fragments(blocks, summary_exprs, edges=False, min_rows=2).drop(
                "block"
            )
        )
        .filter((col("level") == "ERROR") & isnotnull("thrown"))
        .groupBy("thrown", "root_cause")
        .agg(row_count().alias("n_entries"), count_distinct("file_id").alias("n_files"))
    )


def _with_head_level(lines: DataFrame) -> DataFrame:
    """Drop null lines and add ``level``, which is set only for head lines."""
    level = when(tokens.is_entry(), tokens.entry_level())
    return lines.filter(isnotnull("line")).select(
        *POSITION_COLUMNS, "line", evaluate_once(level=level)
    )


def _split_into_fragments(
    blocks: DataFrame, summary_exprs: list[Column], *, edges: bool, min_rows: int = 1
) -> DataFrame:
    """Return the boundary fragments if ``edges`` is true, otherwise the interior fragments.

    Each row has the fragment's position, ``level`` and ``summary_exprs`` evaluated on the ``piece`` array.
    """
    rows = col("rows")
    split_indices = col("cuts")
    num_rows = size("rows")

    def is_head(index: Column) -> Column:
        return rows[index]["level"].isNotNull()

    def build_span(start: Column, fragment_index: Column) -> Column:
        return struct(
            start.alias("first"),
            (coalesce(get(split_indices, fragment_index + 1), num_rows) - start).alias(
                "length"
            ),
        )

    def should_include(span: Column) -> Column:
        is_boundary = (span["first"] + span["length"] == num_rows) | ~is_head(
            span["first"]
        )
        return (span["length"] >= min_rows) & (is_boundary == edges)

    selected_spans = F.filter(transform(split_indices, build_span), should_include)
    fragments = transform(
        selected_spans, lambda span: F.slice(rows, span["first"] + 1, span["length"])
    )
    first_row = get("piece", 0)
    return (
        blocks.withColumn(
            "cuts",
            F.filter(
                sequence(lit(0), num_rows - 1),
                lambda index: (index == 0) | is_head(index),
            ),
        )
        .select(*BLOCK_KEY, explode(fragments).alias("piece"))
        .select(
            *BLOCK_KEY,
            first_row["byte_offset"].alias("byte_offset"),
            first_row["level"].alias("level"),
            *summary_exprs,
        )
    )


def _assign_fragments_to_entries(boundary_fragments: DataFrame) -> DataFrame:
    """Forward-fill entry position and level onto boundary fragments. Their own offset becomes ``piece_offset``."""
    running_window = (
        Window.partitionBy("file_id")
        .orderBy("piece_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_head_offset = F.max(when(isnotnull("level"), col("piece_offset"))).over(
        running_window
    )
    entry_columns = {
        "byte_offset": coalesce(
            last_head_offset, F.min("piece_offset").over(running_window)
        ),
        "level": last("level", ignorenulls=True).over(running_window),
    }
    return boundary_fragments.withColumnRenamed(
        "byte_offset", "piece_offset"
    ).withColumns(entry_columns)
