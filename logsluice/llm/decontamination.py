"""Detect benchmark contamination in documents using approximate substring matching.

Texts are compared as sequences of terms, ignoring case, punctuation and whitespace. An item allowed k edits is
split into k + 1 disjoint n-grams, so by the pigeonhole principle any match contains at least one unchanged. Edit
distance is computed only around n-gram hits, using Myers' bit-parallel algorithm (1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from logsluice.llm.arrays import lengths_to_group_ids, concat_ranges
from logsluice.llm.tables import materialize_join_side
from logsluice.llm.words import map_texts, terms, window_hashes, with_valid_strings
from logsluice.settings import SettingError
from logsluice.sources.workspace import materialize

# A prefilter on the top bits of each hash rules out nearly all positions before the binary search.
_FILTER_BITS = 22
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_percent: int = 20,
    min_terms: int = 4,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where a span of the text matches the item within its edit threshold.

    The threshold is ``error_percent`` of the item's ``n_terms``, rounded down; an edit inserts, deletes or replaces
    a term. ``edits`` is the edit distance of the best match, and ``end_term`` is the exclusive end offset, in terms,
    of the first such match. Items with fewer than ``min_terms`` terms are too short to indicate contamination and
    never match, nor do null or empty texts. Duplicate rows count once, empty tables give no rows, and other columns
    are ignored.

    Documents are never shuffled. Items are sent to executors in blocks of about ``block_bytes``, one scan per block.
    """
    if not 0 <= error_percent < 100 or min_terms < 1:
        raise SettingError(
            "error_percent must be from 0 to 99 and min_terms at least 1"
        )
    items_df = (
        with_valid_strings(benchmark_df.select("item_id", "text"))
        .filter(col("text") != "")
        .distinct()
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    schema = "doc_id BIGINT, item_id BIGINT, n_terms INT, edits INT, end_term BIGINT"
    leak_dfs = []
    for block in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = _NgramIndex(block_df.toArrow(), error_percent, min_terms)
        leak_dfs.append(
            materialize(
                map_texts(docs_df.select("doc_id", "text"), index.leaks, schema)
            )
        )
    return reduce(DataFrame.union, leak_dfs).distinct()


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``leaks_df``, preserving all columns."""
    return docs_df.join(
        materialize_join_side(leaks_df.select("doc_id").distinct()),
        "doc_id",
        "left_anti",
    )


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    One column of the distance matrix is stored as two bit vectors, marking its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _NgramIndex:
    """An index of the n-grams in a block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, error_percent: int, min_terms: int) -> None:
        tokens = terms(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = tokens.vocabulary
        self.codes = tokens.codes
        self.bounds = tokens.bounds()
        self.lengths = np.diff(self.bounds)
        self.budgets = self.lengths * error_percent // 100

        ngram_counts = np.where(self.lengths >= min_terms, self.budgets + 1, 0)
        item_idx = lengths_to_group_ids(ngram_counts)
        ngram_idx = concat_ranges(np.zeros_like(ngram_counts), ngram_counts)
        offsets, ends = (
            (ngram_idx + shift) * self.lengths[item_idx] // ngram_counts[item_idx]
            for shift in (0, 1)
        )
        self.widths = np.unique(ends - offsets)
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self.widths:
            width_mask = ends - offsets == width
            hashes[width_mask] = _hash_ngrams(self.codes, width)[
                (self.bounds[item_idx] + offsets)[width_mask]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = item_idx[order]
        self.offsets = offsets[order]

    def leaks(self, batch: pa.RecordBatch) -> list[tuple]:
        tokens = terms(batch["text"])
        codes = tokens.codes_in(self.vocabulary)
        doc_offsets = tokens.bounds()
        doc_ids = batch["doc_id"].to_pylist()
        leaks = []
        for (row, item), hits in groupby(
            sorted(set(self._hits(codes, tokens.rows))), key=lambda hit: hit[:2]
        ):
            starts = [start - doc_offsets[row] for _, _, start in hits]
            edits, end = self._closest(
                item, codes[doc_offsets[row] : doc_offsets[row + 1]], starts
            )
            if edits <= self.budgets[item]:
                leaks.append(
                    (doc_ids[row], self.item_ids[item], self.lengths[item], edits, end)
                )
        return leaks

    def _hits(
        self, codes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """For each n-gram hit, yield the document row, the item index and the offset where an exact match would start."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.hashes >> _FILTER_SHIFT] = True
        for width in self.widths:
            hashes = _hash_ngrams(codes, width)
            positions = np.flatnonzero(prefilter[hashes >> _FILTER_SHIFT])
            left, right = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            ngram_idx, positions = concat_ranges(left, right - left), np.repeat(
                positions, right - left
            )
            starts = positions - self.offsets[ngram_idx]
            yield from zip(
                rows[positions].tolist(),
                self.owners[ngram_idx].tolist(),
                starts.tolist(),
            )

    def _closest(
        self, item: int, text: np.ndarray, starts: list[int]
    ) -> tuple[int, int]:
        """Run ``find_best_substring_match`` around sorted ``starts``, merging overlapping windows to avoid rescans."""
        pattern = self.codes[self.bounds[item] : self.bounds[item + 1]].tolist()
        max_edits = self.budgets[item]
        windows: list[list[int]] = []
        for start in starts:
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        matches = (
            (find_best_substring_match(pattern, text[low:high].tolist()), low)
            for low, high in windows
        )
        return min((edits, low + end) for (edits, end), low in matches)


def _hash_ngrams(codes: np.ndarray, width: int) -> np.ndarray:
    # Out-of-vocabulary terms have code -1. Symbols must be nonzero, or n-grams of different widths would collide.
    return window_hashes((codes + 2).astype(np.uint64), width)
