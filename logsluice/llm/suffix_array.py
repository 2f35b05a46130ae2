"""A distributed suffix array over many sequences of integers, with its longest common prefixes (LCP).

Each sequence is a document segment: a row of ``doc_id``, ``start`` and ``symbols``. A suffix is identified
by the key (``doc_id``, ``position``) and runs to the end of its segment. Of two suffixes, the *earlier* one
has the smaller key.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    floor,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from logsluice.functions.rows import evaluate_once, row_count
from logsluice.llm.tables import LookupTable
from logsluice.operators.ordering import add_row_numbers, checkpoint_row_order
from logsluice.sources.workspace import materialize

_SEGMENT_KEY = ["doc_id", "start"]
_SUFFIX_COLUMNS = [*_SEGMENT_KEY, "offset", "symbol", "ranks"]
_BLOCKS_PER_MERGE = 64


def rank_suffixes(segments: DataFrame, initial_width: int) -> DataFrame:
    """Rank suffixes by prefix doubling. ``ranks`` covers the first ``initial_width`` symbols, twice as many, and so on.

    Each iteration ranks the distinct pairs of a suffix's rank and the rank ``width`` positions later, so even a
    very frequent prefix is sorted as a single row. A segment is finished once each of its suffixes is unique
    or fully covered. Ordering by the ``ranks`` arrays sorts the suffixes.
    """
    pending = segments.select(
        "*", posexplode("symbols").alias("offset", "symbol")
    ).withColumns(
        {
            "length": size("symbols") - col("offset"),
            "ranks": array().cast("ARRAY<BIGINT>"),
            "prefix": F.slice("symbols", col("offset") + 1, initial_width),
        }
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    finished, width = [], initial_width
    while True:
        prefixes = pending.groupBy("prefix").agg((row_count() > 1).alias("is_tied"))
        # The prefixes are distinct and sorted, so ranks are deterministic across task retries.
        prefix_ranks = LookupTable(
            prefixes.orderBy("prefix").withColumn(
                "rank", monotonically_increasing_id()
            ),
            "prefix",
        )
        ranked = prefix_ranks.onto(pending).withColumn(
            "ranks", array_append("ranks", col("rank"))
        )
        rank_pair = array(
            "rank", lead("rank", width, -1).over(segment_window.orderBy("offset"))
        )
        is_unresolved = F.max(col("is_tied") & (col("length") > width)).over(
            segment_window
        )
        suffixes = materialize(
            ranked.select(
                *_SUFFIX_COLUMNS,
                "length",
                rank_pair.alias("prefix"),
                is_unresolved.alias("is_open"),
            )
        )
        finished.append(suffixes.filter(~col("is_open")).select(*_SUFFIX_COLUMNS))
        pending = suffixes.filter("is_open")
        width = 2 * width
        if pending.isEmpty():
            return reduce(DataFrame.union, finished)


def build_suffix_array(segments: DataFrame, initial_width: int = 16) -> DataFrame:
    """Return each suffix with its one-based sort index ``place`` and its ``lcp`` with the preceding suffix.

    If a suffix and its predecessor both continue a matching pair from one position earlier, their LCP is that pair's
    minus one. Symbols are compared only at the heads of these chains, which is O(n log n) total work (Kärkkäinen,
    Manzini and Puglisi, 2009), and only up to the upper bound implied by the ranks.
    """
    sorted_suffixes = add_row_numbers(
        checkpoint_row_order(
            rank_suffixes(segments, initial_width).orderBy("ranks", *_SEGMENT_KEY)
        ),
        "place",
    )
    predecessors = sorted_suffixes.select(
        (col("place") + 1).alias("place"), struct(*_SUFFIX_COLUMNS).alias("other")
    )
    alignment = {
        "other_doc_id": col("other.doc_id"),
        "other_start": col("other.start"),
        "shift": col("other.offset") - col("offset"),
    }
    pairs = sorted_suffixes.join(predecessors, "place", "left").withColumns(alignment)

    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("offset")
    previous_match = lag(
        when(col("symbol") == col("other.symbol"), struct(*alignment))
    ).over(segment_window)
    pairs = pairs.withColumn("is_head", ~previous_match.eqNullSafe(struct(*alignment)))
    pairs = pairs.withColumn(
        "head", F.max(when(col("is_head"), col("offset"))).over(segment_window)
    )
    chains = pairs.groupBy(*_SEGMENT_KEY, "head", *alignment).agg(
        sort_array(collect_list(struct("offset", "place"))).alias("links"),
        F.max(initial_width * F.pow(2, _common_prefix_length("ranks", "other.ranks")))
        .cast("int")
        .alias("reach"),
    )

    chain_heads = chains.join(segments, _SEGMENT_KEY).withColumn(
        "symbols", F.slice("symbols", col("head") + 1, "reach")
    )
    other_segments = segments.select(*_SEGMENT_KEY, "symbols").toDF(
        "other_doc_id", "other_start", "other_symbols"
    )
    lcp = _common_prefix_length(
        "symbols", F.slice("other_symbols", col("head") + col("shift") + 1, "reach")
    )
    head_pairs = chain_heads.join(
        other_segments, ["other_doc_id", "other_start"], "left"
    )
    suffixes = head_pairs.select(
        *_SEGMENT_KEY, "links", evaluate_once(end=col("head") + lcp)
    ).select("*", inline("links"))
    position = col("start") + col("offset")
    lcp = col("end") - col("offset")
    return materialize(
        suffixes.select("place", "doc_id", position.alias("position"), lcp.alias("lcp"))
    )


def find_longest_repeats(
    suffix_array: DataFrame, block_size: int = 16_384
) -> DataFrame:
    """Find the suffixes that share a prefix with an earlier suffix.

    Returns ``doc_id``, ``position``, the longest shared prefix ``length``, and the ``source_doc_id`` of an earlier
    suffix with that prefix. LCP intervals are resolved block by block. Only the earliest suffixes of intervals
    that touch a block boundary carry over to a larger block, so no interval has to fit in a single task.
    """
    n_suffixes = suffix_array.count()
    pending = suffix_array.withColumns(
        {"length": lit(0), "source_doc_id": col("doc_id"), "is_open": lit(True)}
    )
    finished = []
    while True:
        blocks = pending.groupBy(floor((col("place") - 1) / block_size))
        processed = blocks.applyInArrow(
            _traverse_lcp_intervals, pending.schema.toNullable()
        )
        if block_size >= n_suffixes:
            repeats = reduce(DataFrame.union, finished, processed).filter(
                col("length") > 0
            )
            return repeats.select("doc_id", "position", "length", "source_doc_id")
        processed = materialize(processed)
        finished.append(processed.filter(~col("is_open")))
        pending = processed.filter("is_open")
        block_size = block_size * _BLOCKS_PER_MERGE


def _common_prefix_length(left: Column | str, right: Column | str) -> Column:
    is_equal = array_append(zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False)
    return zeroifnull(array_position(is_equal, False) - 1).cast("int")


def _traverse_lcp_intervals(block: pa.Table) -> pa.Table:
    """Traverse a block's LCP intervals bottom-up. When two merge, mark the later of their earliest suffixes as a repeat."""
    columns = block.sort_by("place").to_pydict()
    suffix_keys = list(zip(columns["doc_id"], columns["position"]))
    lengths = columns["length"]
    interval_stack: list[tuple[int, int]] = []
    for earliest, depth in enumerate([*columns["lcp"][1:], 0]):
        while interval_stack and interval_stack[-1][0] >= depth:
            interval_lcp, candidate = interval_stack.pop()
            earliest, later = sorted((earliest, candidate), key=suffix_keys.__getitem__)
            if interval_lcp > lengths[later]:
                lengths[later], columns["source_doc_id"][later] = (
                    interval_lcp,
                    columns["doc_id"][earliest],
                )
        interval_stack.append((depth, earliest))

    lcp = np.array(columns["lcp"])
    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(np.append(lcp[1:], np.inf)[::-1])[::-1]
    is_unresolved = np.array(lengths) < np.maximum(
        left_boundary_lcp, right_boundary_lcp
    )
    unresolved_indices = np.flatnonzero(is_unresolved)
    lcp[unresolved_indices] = np.minimum.reduceat(
        lcp, np.append(0, unresolved_indices[:-1] + 1)
    )
    return pa.table({**columns, "lcp": lcp, "is_open": is_unresolved}, block.schema)
