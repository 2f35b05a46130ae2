"""Secret scanning: high-recall regexes find candidate credentials, and a random forest filters out false positives.

The features are a candidate's length, its character classes and the transitions between them, its coverage by
common corpus words, and the words in its file path and surrounding context.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    unhex,
    xxhash64,
)

from logsluice.llm.tables import LookupTable, bounded_sample, leaves_only_its_result
from logsluice.llm.trees import Classifier, entropy
from logsluice.llm.words import document_frequencies, map_rows, map_texts
from logsluice.sources.workspace import materialize

_FINDING_COLUMNS = ("path", "before", "value", "after")
_CONTEXT_CHARS = 48

# Match values assigned to credential-like names, passwords in URLs, and long contiguous tokens.
_PATTERNS = (
    r"""(?i)(?:password|passwd|pwd|secret|token|key|auth|credential)\w{0,32}["']?[ \t]{0,8}(?:=>|:=|[:=])[ \t]{0,8}"""
    r"""["']?([^\s"',;]{6,})""",
    r"://[^\s:/@]{1,64}:([^\s/@]{4,256})@",
    r"([A-Za-z0-9+/_-]{20,})",
)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_SHORTEST_WORD, _LONGEST_WORD = 3, 16


def find_candidates(files: DataFrame) -> DataFrame:
    """Find candidate credentials in each ``text`` for manual review and labelling.

    Returns ``doc_id``, ``start`` and ``end`` (zero-based code points, end exclusive), ``path``, the ``value`` and the
    context ``before`` and ``after`` it. Candidates contained in another candidate are dropped.
    """
    schema = "doc_id BIGINT, start INT, end INT, path STRING, before STRING, value STRING, after STRING"
    return map_texts(
        files.select("doc_id", "path", "text"),
        lambda batch: list(_extract_candidates(batch)),
        schema,
    )


@leaves_only_its_result
def scan_secrets(
    files: DataFrame,
    findings: DataFrame,
    min_score: float = 0.5,
    max_findings: int = 20_000,
    min_word_files: int = 2,
) -> DataFrame:
    """Return every candidate in ``files`` (``doc_id``, ``path``, ``text``) with a ``score`` and an ``is_secret`` flag.

    The model is trained on at most ``max_findings`` rows of ``findings``: candidates with a boolean ``is_secret`` label.
    The dictionary contains the words found in at least ``min_word_files`` files. Output values are masked except for
    their first characters. Null and empty texts have no candidates, a null path or context is treated as empty, findings
    without a value or label are ignored, and duplicate rows produce duplicate candidates. With no findings, every
    candidate is flagged as a secret. Empty input returns no rows, and extra columns are ignored.
    """
    is_word = col("term").rlike(f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$") & (
        col("n_docs") >= min_word_files
    )
    dictionary = LookupTable(
        document_frequencies(files).filter(is_word).select("term"), "term"
    )
    extractor = _FeatureExtractor(_count_letter_bigrams(dictionary.facts))

    def extract_features(row: dict) -> list[float]:
        return extractor(
            *(row[name] or "" for name in _FINDING_COLUMNS),
            frozenset(row["words"] or ()),
        )

    def featurize_findings(batch: pa.RecordBatch) -> list[tuple]:
        return [(extract_features(row), row["is_secret"]) for row in batch.to_pylist()]

    def featurize_candidates(batch: pa.RecordBatch) -> list[tuple]:
        return [
            (
                row["doc_id"],
                row["path"],
                row["start"],
                row["end"],
                _mask_value(row["value"]),
                extract_features(row),
            )
            for row in batch.to_pylist()
        ]

    labelled = (
        findings.select(*_FINDING_COLUMNS, col("is_secret").cast("boolean"))
        .fillna("")
        .dropna()
        .filter("value != ''")
    )
    labelled = _with_dictionary_words(
        bounded_sample(labelled, max_findings), dictionary
    )
    training_data = map_rows(
        labelled, featurize_findings, "features ARRAY<DOUBLE>, label BOOLEAN"
    )
    forest = RandomForestClassifier(
        numTrees=40,
        maxDepth=10,
        featureSubsetStrategy="onethird",
        maxMemoryInMB=32,
        seed=0,
    )
    schema = "doc_id BIGINT, path STRING, start INT, end INT, preview STRING, features ARRAY<DOUBLE>"
    candidates = map_rows(
        _with_dictionary_words(find_candidates(files), dictionary),
        featurize_candidates,
        schema,
    )
    scored = Classifier(forest, training_data, default=1.0).with_score(candidates)
    return scored.withColumn("is_secret", col("score") >= min_score)


def _with_dictionary_words(candidates: DataFrame, dictionary: LookupTable) -> DataFrame:
    """Add the dictionary ``words`` contained in each ``value``, or null if none. Each distinct value is looked up once."""

    def extract_letter_runs(batch: pa.RecordBatch) -> list[tuple]:
        return [
            (row["key"], run)
            for row in batch.to_pylist()
            for run in set(_iter_letter_runs(row["text"]))
        ]

    candidates = materialize(candidates.withColumn("key", unhex(md5("value"))))
    distinct_values = candidates.select("key", col("value").alias("text")).distinct()
    letter_runs = map_texts(
        distinct_values, extract_letter_runs, "key BINARY, run STRING"
    )
    prefix_lengths = letter_runs.withColumn(
        "length", explode(sequence(lit(_SHORTEST_WORD), length("run")))
    )
    matched_terms = dictionary.onto(
        prefix_lengths.select("key", left("run", col("length")).alias("term")),
        spread_by="key",
    )
    words_by_key = LookupTable(
        matched_terms.groupBy("key").agg(collect_set("term").alias("words")), "key"
    )
    return words_by_key.onto(
        candidates.withColumn("lot", xxhash64(*candidates.columns)),
        "left",
        spread_by="lot",
    )


def _iter_letter_runs(value: str) -> Iterator[str]:
    """Yield the run of letters at each possible word start, truncated to the maximum word length."""
    for run in re.findall("[a-z]+", value.lower()):
        yield from (
            run[start : start + _LONGEST_WORD]
            for start in range(len(run) - _SHORTEST_WORD + 1)
        )


def _count_letter_bigrams(words: DataFrame) -> list[tuple[str, int]]:
    """Count letter bigrams in ``words``, padded with a space at each end. Collects at most 27 x 27 rows."""
    bigrams = regexp_extract_all(concat(lit(" "), "term", lit(" ")), lit("(?=(..))"), 1)
    return (
        words.select(explode(bigrams).alias("pair")).groupBy("pair").count().collect()
    )


def _extract_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
    # Prefilter with Arrow, which detects a match much faster than Python but does not return its offsets.
    match_mask = [
        pc.match_substring_regex(batch["text"], pattern).fill_null(False)
        for pattern in _PATTERNS
    ]
    match_mask = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in match_mask]
    )
    for row in np.flatnonzero(match_mask.any(axis=1)):
        doc_id, path, text = (
            batch[name][row].as_py() for name in ("doc_id", "path", "text")
        )
        patterns = (
            pattern
            for pattern, has_match in zip(_PATTERNS, match_mask[row])
            if has_match
        )
        spans = [
            match.span(1)
            for pattern in patterns
            for match in re.finditer(pattern, text, re.ASCII)
        ]
        max_end = 0
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            if end > max_end:
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                yield doc_id, start, end, path, before, text[start:end], after
                max_end = end


class _FeatureExtractor:
    """Builds a candidate's feature vector, including its surprisal under a letter bigram model."""

    def __init__(self, bigram_counts: Iterable[tuple[str, int]]) -> None:
        counts = np.full((128, 128), 0.5)
        for (first, second), count in bigram_counts:
            counts[ord(first), ord(second)] += count
        self._surprise = -np.log2(counts / counts.sum(axis=1, keepdims=True))
        self._class_of = np.full(128, len(_CHAR_CLASSES))
        for class_id, chars in enumerate(_CHAR_CLASSES):
            self._class_of[list(chars.encode())] = class_id

    def __call__(
        self, path: str, before: str, value: str, after: str, words: frozenset[str]
    ) -> list[float]:
        ascii_bytes = value.encode("ascii", "replace")
        classes = self._class_of[np.frombuffer(ascii_bytes, np.uint8)]
        letters = np.frombuffer(ascii_bytes.lower(), np.uint8)
        n_classes = len(_CHAR_CLASSES) + 1
        words_before = _split_words(before)
        words_after = _split_words(after)
        return [
            len(value),
            entropy(value),
            self._coverage(value, words),
            self._surprise[letters[:-1], letters[1:]].sum() / len(value),
            np.count_nonzero(classes[:-1] != classes[1:]) / len(value),
            *np.bincount(classes, minlength=n_classes) / len(value),
            *np.bincount(classes[:-1] * n_classes + classes[1:], minlength=n_classes**2)
            / len(value),
            float(not value.strip(string.hexdigits)),
            float(before.rstrip("\"' \t").endswith((":", "=", ">"))),
            *_hash_features(words_before[-1:], 48),
            *_hash_features(words_before[-3:] + words_after[:1], 32),
            *_hash_features(_split_words(path), 24),
        ]

    def _coverage(self, value: str, words: frozenset[str]) -> float:
        """Return the fraction of characters in ``value`` covered by dictionary ``words``."""
        lowered = value.lower()
        n_covered = 0
        covered_end = 0
        for run in re.finditer("[a-z]+", lowered):
            for start in range(*run.span()):
                ends = range(
                    min(start + _LONGEST_WORD, run.end()),
                    max(start + _SHORTEST_WORD - 1, covered_end),
                    -1,
                )
                if end := next(
                    (end for end in ends if lowered[start:end] in words), None
                ):
                    n_covered = n_covered + end - max(start, covered_end)
                    covered_end = end
        return n_covered / len(lowered)


def _mask_value(value: str) -> str:
    return value[: min(4, len(value) // 4)] + "…"


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def _hash_features(words: list[str], n_buckets: int) -> list[float]:
    active_buckets = {zlib.crc32(word.encode()) % n_buckets for word in words}
    return [float(bucket in active_buckets) for bucket in range(n_buckets)]
