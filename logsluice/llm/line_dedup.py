"""Deduplicate runs of lines using a suffix array over line ID sequences, keeping the first occurrence.

Text is split on LF and lines are compared with surrounding whitespace stripped. Blank lines are ignored: they
neither start nor break a run, and are removed only when they fall inside one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    flatten,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from logsluice.functions.rows import row_count
from logsluice.llm.suffix_array import find_longest_repeats, build_suffix_array
from logsluice.llm.tables import (
    LookupTable,
    leaves_only_its_result,
    materialize_join_side,
)
from logsluice.llm.words import map_rows, map_texts
from logsluice.sources.workspace import materialize

MIN_CHARS = 50


@leaves_only_its_result
def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Find the maximal runs of lines that also occur under a smaller ``doc_id`` or earlier in the same text.

    Returns ``doc_id``, ``first_line`` and ``last_line`` (zero-based), ``n_chars`` and the ``source_doc_id`` of an
    earlier occurrence. Lines shared by multiple documents count regardless of length. A line repeated only
    within one document counts only in a run of at least ``min_chars`` characters; shorter runs are split at it.
    Runs may overlap. Null and blank texts have no runs, and duplicate rows for the same ``doc_id`` count
    once. Empty input returns no rows, and other columns are ignored.
    """
    fingerprint_schema = "doc_id BIGINT, digests ARRAY<BINARY>, line_numbers ARRAY<INT>, chars_before ARRAY<BIGINT>"
    fingerprints = materialize(
        map_texts(docs.select("doc_id", "text"), _fingerprint_lines, fingerprint_schema)
    )
    segments = materialize(_split_at_unique_lines(fingerprints))

    # Deduplicate segments so that each is suffix-sorted only once. Every later occurrence is a full-length repeat.
    first_occurrences = LookupTable(
        segments.groupBy("symbols").agg(
            F.min(struct("doc_id", "start")).alias("first")
        ),
        "symbols",
    )
    duplicates = first_occurrences.onto(segments).filter(
        struct("doc_id", "start") != col("first")
    )
    repeats = find_longest_repeats(
        build_suffix_array(first_occurrences.facts.select("first.*", "symbols"))
    )
    repeats = repeats.union(
        duplicates.select("doc_id", "start", size("symbols"), "first.doc_id")
    )

    repeats_by_end = repeats.repartition("doc_id").groupBy(
        "doc_id", (col("position") + col("length")).alias("end")
    )
    maximal_runs = repeats_by_end.agg(
        F.min("position").alias("start"),
        min_by("source_doc_id", "position").alias("source"),
    )
    runs_by_doc = maximal_runs.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "source")).alias("runs")
    )

    unshared_by_doc = segments.select(
        "doc_id", explode("unshared").alias("position")
    ).groupBy("doc_id")
    runs_by_doc = runs_by_doc.join(
        unshared_by_doc.agg(collect_list("position").alias("unshared")),
        "doc_id",
        "left",
    )
    runs_with_offsets = runs_by_doc.join(
        fingerprints.drop("digests"), "doc_id"
    ).distinct()
    schema = "doc_id BIGINT, first_line INT, last_line INT, n_chars BIGINT, source_doc_id BIGINT"
    return map_rows(
        runs_with_offsets, lambda batch: list(_find_line_runs(batch, min_chars)), schema
    )


def remove_line_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the lines covered by ``runs`` from ``text``, preserving all rows and other columns of ``docs``.

    A text with all its lines removed becomes empty; a null text stays null.
    """
    lines_to_remove = flatten(collect_list(sequence("first_line", "last_line"))).alias(
        "line_numbers"
    )
    removals = materialize_join_side(runs.groupBy("doc_id").agg(lines_to_remove))

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removals.line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Passing the lines in as an argument splits the text once instead of once per line.
    deduplicated_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    text = when(
        removals.line_numbers.isNull() | col("text").isNull(), col("text")
    ).otherwise(deduplicated_text)
    joined = docs.join(removals, docs.doc_id == removals.doc_id, "left")
    return joined.withColumn("text", text).drop(removals.doc_id, removals.line_numbers)


def _fingerprint_lines(batch: pa.RecordBatch) -> list[tuple]:
    """Return the 128-bit digests, line numbers and cumulative character counts of each text's non-blank lines."""
    fingerprints = []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        lines = {
            line_number: line
            for line_number, line in enumerate(map(str.strip, (text or "").split("\n")))
            if line
        }
        digests = [xxhash.xxh3_128_digest(line.encode()) for line in lines.values()]
        fingerprints.append(
            (
                doc_id,
                digests,
                list(lines),
                list(accumulate(map(len, lines.values()), initial=0)),
            )
        )
    return fingerprints


def _find_line_runs(batch: pa.RecordBatch, min_chars: int) -> Iterator[tuple]:
    """Yield each text's runs as line ranges, splitting short runs at unshared lines and dropping nested runs."""
    for doc in batch.to_pylist():
        line_numbers = doc["line_numbers"]
        chars_before = doc["chars_before"]
        unshared = set(doc["unshared"] or ())
        spans = []
        for run in doc["runs"]:
            start, end = run["start"], run["end"]
            is_short = chars_before[end] - chars_before[start] < min_chars
            split_points = (
                sorted(unshared.intersection(range(start, end))) if is_short else []
            )
            spans += [
                (left + 1, right, run["source"])
                for left, right in zip([start - 1, *split_points], [*split_points, end])
            ]
        max_end = 0
        for start, end, source_doc_id in sorted(
            spans, key=lambda span: (span[0], -span[1], span[2])
        ):
            if end > max(start, max_end):
                yield doc["doc_id"], line_numbers[start], line_numbers[
                    end - 1
                ], chars_before[end] - chars_before[start], source_doc_id
                max_end = end


def _split_at_unique_lines(fingerprints: DataFrame) -> DataFrame:
    """Split each text into segments of line IDs at globally unique lines, which cannot be part of a repeat.

    ``unshared`` holds the positions of the lines that appear in no other document.
    """
    lines = fingerprints.select(
        "doc_id", posexplode("digests").alias("position", "digest")
    )
    is_unshared = (F.min("doc_id") == F.max("doc_id")).alias("is_unshared")
    line_counts = lines.groupBy("digest").agg(row_count().alias("count"), is_unshared)
    repeated_lines = (
        line_counts.filter(col("count") > 1)
        .drop("count")
        .sortWithinPartitions("digest")
    )
    line_ids = LookupTable(
        repeated_lines.withColumn("line_id", monotonically_increasing_id()), "digest"
    )

    n_skipped = col("position") - dense_rank().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    sorted_lines = sort_array(collect_set(struct("position", "line_id")))
    segments = (
        line_ids.onto(lines)
        .withColumn("skipped", n_skipped)
        .groupBy("doc_id", "skipped")
    )
    return segments.agg(
        F.min("position").alias("start"),
        sorted_lines["line_id"].alias("symbols"),
        collect_set(when(col("is_unshared"), col("position"))).alias("unshared"),
    ).drop("skipped")
