"""Tokenize texts inside Spark tasks, in batches of a few megabytes.

A *token* is a run of characters without ASCII whitespace, with A to Z lowercased. A *term* is a lowercased run
of letters and digits in any script. Arrow splits and dictionary-encodes the texts, so Python only handles
the distinct words of a batch.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsluice.llm.arrays import (
    group_ids_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    mix64,
)

_MAX_BATCH_BYTES = 2 << 20
_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)

Converter = Callable[[pa.RecordBatch], Mapping[str, object] | Sequence[tuple]]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of ``n_texts`` texts, in reading order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    def bounds(self) -> np.ndarray:
        """Return offsets such that text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""
        return group_ids_to_offsets(self.rows, self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, code and count of each distinct word in each text, sorted by row."""
        vocab_size = max(len(self.vocabulary), 1)
        flat_indices, counts = np.unique(
            self.rows * vocab_size + self.codes, return_counts=True
        )
        return flat_indices // vocab_size, flat_indices % vocab_size, counts

    def codes_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in the given vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )

    def only(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Re-encode the words with the given vocabulary, dropping out-of-vocabulary words."""
        codes = self.codes_in(vocabulary)
        return TokenizedTexts(
            vocabulary, codes[codes >= 0], self.rows[codes >= 0], self.n_texts
        )

    def expand(self, expansions: TokenizedTexts) -> TokenizedTexts:
        """Replace each word with zero or more words; ``expansions`` has one text per vocabulary entry."""
        offsets = expansions.bounds()
        lengths = np.diff(offsets)[self.codes]
        codes = expansions.codes[concat_ranges(offsets[self.codes], lengths)]
        return TokenizedTexts(
            expansions.vocabulary, codes, np.repeat(self.rows, lengths), self.n_texts
        )


def tokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into tokens; a null text has none."""
    return _dictionary_encode(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )


def terms(texts: pa.Array) -> TokenizedTexts:
    """Split each text into terms; a null text has none."""
    tokenized = tokens(texts)
    trimmed = pc.utf8_lower(pc.ascii_trim(tokenized.vocabulary, string.punctuation))
    # Nearly every token is alphanumeric after trimming, so run the much slower regex only on the rest.
    needs_split = pc.invert(pc.utf8_is_alnum(trimmed))
    normalized = pc.replace_with_mask(
        trimmed,
        needs_split,
        pc.replace_substring_regex(
            trimmed.filter(needs_split), _TERM_SEPARATOR_PATTERN, " "
        ),
    )
    return tokenized.expand(_dictionary_encode(pc.ascii_split_whitespace(normalized)))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values; the result is indexed by window start."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, window_size):
        combined *= _HASH_STEP
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def with_valid_strings(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark tolerates them in strings, but Python does not."""
    return df.withColumns(
        {name: make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def map_rows(df: DataFrame, convert: Converter, schema: str) -> DataFrame:
    """Apply ``convert`` to each record batch. It must return either columns keyed by name or a list of rows."""
    return _map_slices(df, lambda batch: [batch], convert, schema)


def map_texts(df: DataFrame, convert: Converter, schema: str) -> DataFrame:
    """Like ``map_rows``, but limit the bytes of ``text`` per batch, not counting the batch's first row."""

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // _MAX_BATCH_BYTES
        )
        offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        return [
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        ]

    return _map_slices(df, split_batch, convert, schema)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each ``term`` in the ``text`` column with ``n_docs``, the number of rows that contain it."""

    def count_docs_per_term(batch: pa.RecordBatch) -> dict:
        tokenized = terms(batch["text"])
        return {
            "term": tokenized.vocabulary,
            "n_docs": np.bincount(
                tokenized.counts()[1], minlength=len(tokenized.vocabulary)
            ),
        }

    partial_counts = map_texts(
        docs.select("text"), count_docs_per_term, "term STRING, n_docs BIGINT"
    )
    return partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))


def _dictionary_encode(word_lists: pa.ListArray) -> TokenizedTexts:
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    rows = lengths_to_group_ids(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )[is_nonempty.to_numpy(zero_copy_only=False)]
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows, len(word_lists)
    )


def _map_slices(
    df: DataFrame, split_batch: Callable, convert: Converter, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in map(convert, split_batch(batch)):
                if isinstance(result, Mapping):
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)
                else:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(result, pa.struct(arrow_schema))
                    )

    return with_valid_strings(df).mapInArrow(convert_batches, schema)
