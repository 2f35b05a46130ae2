"""Score toxicity with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Abusive content is a few words in a long text, so with the full vocabulary the nearest examples would just be
those on the same topic. The vectors are therefore restricted to *cues*: the terms, and four-letter stems of
terms, that are more frequent in texts labelled toxic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    size,
    when,
    zeroifnull,
)

from logsluice.functions.rows import row_count
from logsluice.llm.arrays import group_ids_to_offsets, lengths_to_group_ids
from logsluice.llm.blockmax import BlockMaxIndex
from logsluice.llm.setsketch import build_shingle_sets
from logsluice.llm.tables import bounded_sample
from logsluice.llm.words import (
    TokenizedTexts,
    to_list_array,
    map_rows,
    map_texts,
    terms,
)
from logsluice.sources.workspace import materialize

logger = logging.getLogger(__name__)

_VECTORS_SCHEMA = (
    "doc_id BIGINT, n_terms BIGINT, cues ARRAY<BIGINT>, counts ARRAY<BIGINT>"
)
_SCORES_SCHEMA = (
    "doc_id BIGINT, score DOUBLE, cues ARRAY<STRING>, "
    "neighbours ARRAY<STRUCT<doc_id BIGINT, toxic INT, cosine DOUBLE>>"
)

_STEM_LENGTH = 4
_NUM_MINHASHES = 3
# Cue selection: the cap on a term's count per example, and the toxic-to-clean odds ratio a cue must exceed.
_MAX_TERM_COUNT = 3
_MIN_ODDS_RATIO = 3
# IDF assumed for an ordinary term when computing salience; matches a document frequency of about 1 in 50.
_DEFAULT_IDF = 5.0
_MAX_EXPLANATION_ITEMS = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_examples``, ``max_cues`` and ``max_postings`` limit the size of the model, which is copied to every task.

    ``min_evidence`` is the minimum G-test statistic for a cue; 15 corresponds to a p-value of about 0.0001.
    """

    neighbours: int = 15
    min_evidence: float = 15.0
    max_examples: int = 50_000
    max_cues: int = 20_000
    max_postings: int = 1_000_000


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return the ``doc_id`` of each row of ``docs`` with a ``score``, the probability that its ``text`` is toxic.

    ``labels`` sets ``toxic`` to 1 or 0 for some ``doc_id`` values; other labels are ignored, and conflicts resolve
    to 1. Each score is explained by the text's three highest-weighted ``cues`` and three nearest ``neighbours``,
    with neighbour ties broken by the smaller id. A score depends only on the text, so duplicate rows score the same.
    All texts without cues, including null and empty ones, share one score, which is low unless many toxic examples
    also lack cues. If the labels contain a single class, every score equals that label; with no labels it is 0.
    Empty input returns no rows, and extra columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    examples = _select_examples(docs, labels, settings.max_examples)
    cues = _select_cues(docs, examples, settings)

    def count_cues(batch: pa.RecordBatch) -> dict:
        tokenized = terms(batch["text"])
        rows, codes, counts = tokenized.expand(
            _with_stems(tokenized.vocabulary).only(cues)
        ).counts()
        list_arrays = (
            to_list_array(group_ids_to_offsets(rows, len(batch)), values)
            for values in (codes, counts)
        )
        return dict(
            zip(("cues", "counts"), list_arrays),
            doc_id=batch["doc_id"],
            n_terms=np.diff(tokenized.bounds()),
        )

    vectors = materialize(map_texts(docs, count_cues, _VECTORS_SCHEMA))
    doc_freqs = np.zeros(len(cues))
    for cue, count in (
        vectors.select(explode("cues").alias("cue")).groupBy("cue").count().collect()
    ):
        doc_freqs[cue] = count
    idf = 1 + np.log((1 + vectors.count()) / (1 + doc_freqs))

    labelled = vectors.join(examples, "doc_id")
    n_labelled, n_postings = labelled.agg(
        row_count(), zeroifnull(F.sum(size("cues")))
    ).first()
    if n_postings > settings.max_postings:
        labelled = bounded_sample(
            labelled, n_labelled * settings.max_postings // n_postings
        )
    return map_rows(
        vectors,
        _KnnScorer(
            labelled.toArrow(), cues.to_pylist(), idf, settings.neighbours
        ).judge,
        _SCORES_SCHEMA,
    )


def _select_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` labels, drop near-duplicate texts and add a broadcast hint.

    Among texts that share a label and a MinHash value, only the smallest ``doc_id`` is kept. Otherwise every word
    of a heavily duplicated toxic text would be selected as a cue.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter(col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(
        bounded_sample(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), limit
        )
    )

    def compute_minhashes(batch: pa.RecordBatch) -> dict:
        minhashes = (
            build_shingle_sets(batch["text"], 5).minima(_NUM_MINHASHES).view(np.int64)
        )
        rows = np.repeat(np.arange(len(batch)), _NUM_MINHASHES)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "toxic": batch["toxic"].take(rows),
            "signature": minhashes.ravel(),
        }

    signatures = map_texts(
        docs.join(broadcast(sample), "doc_id"),
        compute_minhashes,
        "doc_id BIGINT, toxic INT, signature BIGINT",
    )
    min_doc_ids = signatures.groupBy("toxic", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = (
        min_doc_ids.groupBy("doc_id", "toxic")
        .count()
        .filter(col("count") == _NUM_MINHASHES)
    )
    return broadcast(materialize(deduplicated.drop("count")))


def _select_cues(
    docs: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select the terms and stems that are overrepresented in toxic examples, by odds ratio and G-test."""
    n_examples, n_toxic = examples.agg(row_count(), zeroifnull(F.sum("toxic"))).first()
    if not 0 < n_toxic < n_examples:
        logger.warning(
            "%d of %d examples are toxic, so there is nothing to learn",
            n_toxic,
            n_examples,
        )
        return pa.array([], pa.string())

    def count_terms_by_label(batch: pa.RecordBatch) -> dict:
        tokenized = terms(batch["text"])
        tokenized = tokenized.expand(_with_stems(tokenized.vocabulary))
        rows, codes, counts = tokenized.counts()
        bin_ids = 2 * codes + batch["toxic"].to_numpy()[rows]
        term_counts = np.bincount(
            bin_ids, np.minimum(counts, _MAX_TERM_COUNT), 2 * len(tokenized.vocabulary)
        ).astype(np.int64)
        return {
            "cue": tokenized.vocabulary,
            "clean": term_counts[0::2],
            "toxic": term_counts[1::2],
        }

    def g_statistic(toxic_count: Column, clean_count: Column) -> Column:
        cells = (
            (toxic_count, n_toxic / n_examples),
            (clean_count, 1 - n_toxic / n_examples),
        )
        return sum(
            when(
                n > 0, 2 * n * log(n / ((toxic_count + clean_count) * prior))
            ).otherwise(0)
            for n, prior in cells
        )

    partial_counts = map_texts(
        docs.join(examples, "doc_id"),
        count_terms_by_label,
        "cue STRING, clean BIGINT, toxic BIGINT",
    )
    toxic_present = F.sum("toxic")
    clean_present = F.sum("clean")
    toxic_absent = greatest(_MAX_TERM_COUNT * n_toxic - toxic_present, lit(0))
    clean_absent = greatest(
        _MAX_TERM_COUNT * (n_examples - n_toxic) - clean_present, lit(0)
    )
    exceeds_odds_ratio = (
        toxic_present * clean_absent > _MIN_ODDS_RATIO * clean_present * toxic_absent
    )
    evidence = when(
        exceeds_odds_ratio,
        g_statistic(toxic_present, clean_present)
        + g_statistic(toxic_absent, clean_absent),
    ).alias("evidence")
    selected = (
        partial_counts.groupBy("cue")
        .agg(evidence)
        .filter(col("evidence") >= settings.min_evidence)
    )
    return pa.array(
        [
            row.cue
            for row in selected.orderBy(desc("evidence"), "cue").take(settings.max_cues)
        ],
        pa.string(),
    )


def _with_stems(vocabulary: pa.Array) -> TokenizedTexts:
    """Map each term to a two-word text: the term itself and its stem suffixed with ``*``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH), "*", ""
    )
    encoded = pa.concat_arrays([vocabulary, stems]).dictionary_encode()
    codes = encoded.indices.to_numpy().reshape(2, len(vocabulary)).T.ravel()
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        np.repeat(np.arange(len(vocabulary)), 2),
        len(vocabulary),
    )


class _TfidfVector(NamedTuple):
    """A text's L2-normalized TF-IDF vector over the cues; ``salience`` is their percentage of its total weight."""

    cues: np.ndarray
    weights: np.ndarray
    salience: float


class _KnnScorer:
    """A k-NN scorer over indexed examples. Votes are weighted by squared cosine and calibrated with Platt scaling.

    Votes are also scaled by cue salience, so an isolated cue in a long text has little effect. The calibration
    is fitted on each example's leave-one-out votes.
    """

    def __init__(
        self, examples: pa.Table, cues: list[str], idf: np.ndarray, k: int
    ) -> None:
        self._ids, first_indices = np.unique(
            examples["doc_id"].to_numpy(), return_index=True
        )
        columns = examples.take(first_indices).columns
        examples = pa.record_batch(
            [column.combine_chunks() for column in columns], examples.schema
        )
        self._labels = examples["toxic"].to_numpy()
        self._cues = cues
        self._idf = idf
        self._k = k
        rows, codes, weights, norms = self._weigh(examples)
        self._index = BlockMaxIndex(rows, codes, weights / norms[rows], len(cues))

        votes = np.zeros((len(examples), 3))
        for row, vector in enumerate(self._vectors(examples)):
            rows, cosines = self._index.nearest(vector.cues, vector.weights, k + 1)
            votes[row] = self._votes(
                vector, rows[rows != row][:k], cosines[rows != row][:k]
            )
        has_both_classes = 0 < self._labels.sum() < len(self._labels)
        self._scaling = (
            _fit_platt_scaling(votes, self._labels) if has_both_classes else None
        )

    def judge(self, batch: pa.RecordBatch) -> list[tuple]:
        results = []
        for doc_id, vector in zip(batch["doc_id"].to_pylist(), self._vectors(batch)):
            rows, cosines = self._index.nearest(vector.cues, vector.weights, self._k)
            top_cues = [
                self._cues[code]
                for code in vector.cues[
                    np.argsort(-vector.weights, kind="stable")[:_MAX_EXPLANATION_ITEMS]
                ]
            ]
            top_neighbours = [
                (self._ids[row], self._labels[row], cosine)
                for row, cosine in zip(rows[:_MAX_EXPLANATION_ITEMS], cosines)
            ]
            results.append(
                (
                    doc_id,
                    self._chance(self._votes(vector, rows, cosines)),
                    top_cues,
                    top_neighbours,
                )
            )
        return results

    def _weigh(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, cue code and TF-IDF weight of each vector entry, and the L2 norm of each row."""
        rows = lengths_to_group_ids(batch["cues"].value_lengths().to_numpy())
        codes = batch["cues"].flatten().to_numpy()
        weights = batch["counts"].flatten().to_numpy() * self._idf[codes]
        return rows, codes, weights, np.sqrt(np.bincount(rows, weights**2, len(batch)))

    def _vectors(self, batch: pa.RecordBatch) -> Iterator[_TfidfVector]:
        rows, codes, weights, norms = self._weigh(batch)
        saliences = (
            100
            * norms**2
            / (norms**2 + _DEFAULT_IDF**2 * np.maximum(batch["n_terms"].to_numpy(), 1))
        )
        offsets = group_ids_to_offsets(rows, len(batch))
        weights = weights / norms[rows]
        for start, end, salience in zip(offsets, offsets[1:], saliences):
            yield _TfidfVector(codes[start:end], weights[start:end], salience)

    def _votes(
        self, vector: _TfidfVector, rows: np.ndarray, cosines: np.ndarray
    ) -> tuple[float, float, float]:
        """Return the calibration features: an intercept term and the log-scaled clean and toxic votes."""
        return 1.0, *np.log1p(
            vector.salience * np.bincount(self._labels[rows], cosines**2, 2)
        )

    def _chance(self, votes: tuple[float, float, float]) -> float:
        return (
            float(self._labels.any())
            if self._scaling is None
            else _sigmoid(self._scaling @ votes)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps. A small L2 penalty keeps it finite on separable data."""
    ridge = np.diag([1e-6, 0.1, 0.1])
    coefficients = np.zeros(votes.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(votes @ coefficients)
        hessian = (votes.T * (probabilities * (1 - probabilities))) @ votes + ridge
        step = np.linalg.solve(
            hessian, votes.T @ (labels - probabilities) - ridge @ coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients
