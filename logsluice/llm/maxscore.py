"""Exact top-k inner-product search over sparse integer vectors with MaxScore (Turtle and Flood, 1995).

A vector is a row of ``id``, distinct ``terms`` and their ``weights``, which may be negative. Each term has one
posting list per sign, so a list either raises scores, by at most a known bound, or can only lower them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from logsluice.llm.arrays import (
    top_k_indices,
    search_sorted_keys,
    lengths_to_group_ids,
    concat_ranges,
)
from logsluice.settings import SettingError

_SEED_LISTS = 48
_SEEDS_PER_RESULT = 8


def quantize(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Quantize dense vectors to sparse ones: component x of dimension d becomes term d with weight floor(scale * x).

    A vector is dropped if it is null, or if a component is null, not finite or too large for an integer.
    """
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: coalesce(F.abs(x) < 2.0**63, lit(False)))
    return df.filter(is_valid).select(
        col(id_col).alias("id"),
        transform(vector_col, lambda _, dimension: dimension).alias("terms"),
        transform(scaled, lambda x: floor(x)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    part_postings: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Ties go to the smaller id. A vector that shares no term with the query, such as an empty one, scores 0.
    Rows containing nulls are dropped, duplicate rows count once, and scores beyond 64 bits raise an error. Empty
    input returns no rows, and other columns are ignored.

    Vectors are partitioned into shards and queries into blocks of about ``part_postings`` weights. Each task
    indexes one shard and runs one block of queries against it, and the per-shard results are then merged.
    """
    if k < 1:
        raise SettingError(f"k must be at least 1, not {k}")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = {"query_id": [], "id": [], "score": []}
        index = ShardIndex(shard)
        query_batch = _VectorBatch(block)
        for row, query_id in enumerate(query_batch.ids):
            ids, scores = index.search(*query_batch[row], k + skip_own_id)
            for name, values in zip(results, ([query_id] * len(ids), ids, scores)):
                results[name].extend(values)
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in results.items()}
        )

    (queries, block_id, all_block_ids), (vectors, shard_id, all_shard_ids) = (
        _assign_shards(df, part_postings) for df in (queries, vectors)
    )
    grouped_queries = queries.withColumns(
        {"block": block_id, "shard": all_shard_ids}
    ).groupBy("block", "shard")
    grouped_vectors = vectors.withColumns(
        {"block": all_block_ids, "shard": shard_id}
    ).groupBy("block", "shard")
    results = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_shard, "query_id BIGINT, id BIGINT, score BIGINT"
    )
    if skip_own_id:
        results = results.filter(col("id") != col("query_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _assign_shards(
    df: DataFrame, part_postings: int
) -> tuple[DataFrame, Column, Column]:
    """Return the valid rows, a shard ID expression and an expression that explodes to all shard IDs."""
    column_types = {
        "id": "BIGINT",
        "terms": "ARRAY<BIGINT>",
        "weights": "ARRAY<BIGINT>",
    }
    df = df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in column_types.items())
    ).dropna()
    has_null = exists(concat("terms", "weights"), lambda value: value.isNull())
    df = df.filter(~has_null & (size("terms") == size("weights")))
    n_shards = math.ceil(
        (df.agg(F.sum(size("terms") + 1)).first()[0] or 1) / part_postings
    )
    return (
        df,
        pmod(F.hash("id"), lit(n_shards)),
        explode(sequence(lit(0), lit(n_shards - 1))),
    )


class _VectorBatch:
    """A batch of sparse vectors, deduplicated and sorted by id."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
        terms, weights = (
            table[name].take(first_indices).combine_chunks()
            for name in ("terms", "weights")
        )
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()
        self.lengths = terms.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.starts[row], self.starts[row] + self.lengths[row])
        order = np.argsort(self.terms[row_slice])
        return self.terms[row_slice][order], self.weights[row_slice][order]

    def scores(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the exact inner products of the given rows with a query vector whose terms are sorted."""
        flat_indices = concat_ranges(self.starts[rows], self.lengths[rows])
        matched, positions = search_sorted_keys(terms, self.terms[flat_indices])
        scores = np.zeros(len(rows), np.int64)
        np.add.at(
            scores,
            lengths_to_group_ids(self.lengths[rows])[matched],
            self.weights[flat_indices[matched]] * weights[positions],
        )
        return scores


class ShardIndex:
    """An inverted index over the vectors of one shard. ``postings_read`` counts the postings read across searches."""

    def __init__(self, table: pa.Table) -> None:
        self._vectors = vectors = _VectorBatch(table)
        rows = lengths_to_group_ids(vectors.lengths)
        is_nonzero = vectors.weights != 0
        self._norms = np.sqrt(
            np.bincount(rows, vectors.weights.astype(float) ** 2, len(vectors.ids))
        )
        self._terms, codes = np.unique(vectors.terms[is_nonzero], return_inverse=True)
        list_ids = 2 * codes + (vectors.weights[is_nonzero] < 0)
        order = np.argsort(list_ids, kind="stable")
        self._rows = rows[is_nonzero][order]
        self._weights = vectors.weights[is_nonzero][order]
        self._bounds = np.searchsorted(
            list_ids[order], np.arange(2 * len(self._terms) + 1)
        )
        self._extremes = np.zeros(2 * len(self._terms))
        np.maximum.at(self._extremes, list_ids, np.abs(vectors.weights[is_nonzero]))
        self._extremes[1::2] *= -1
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors for a query with sorted ``terms``."""
        in_vocabulary, codes = search_sorted_keys(self._terms, terms)
        list_ids = np.concatenate([2 * codes, 2 * codes + 1])
        query_weights = np.tile(weights[in_vocabulary], 2)
        score_bounds = query_weights * self._extremes[list_ids]
        if (
            max(
                score_bounds[score_bounds > 0].sum(),
                -score_bounds[score_bounds < 0].sum(),
            )
            >= 2.0**63
        ):
            raise OverflowError(
                "inner products could exceed 64 bits; use smaller weights"
            )
        # Keep a term's two posting lists together; applying all negative contributions last would delay pruning.
        order = np.lexsort(
            (-score_bounds, -np.tile(np.maximum(*np.split(score_bounds, 2)), 2))
        )
        list_ids = list_ids[order]
        query_weights = query_weights[order]
        upper_bounds = np.maximum(score_bounds[order], 0)
        # Bound the score that the remaining lists can add, both in absolute terms and per unit of vector norm.
        remaining_bound = _suffix_sums(upper_bounds) * (1 + 1e-9)
        remaining_norm = np.sqrt(
            _suffix_sums((upper_bounds > 0) * query_weights.astype(float) ** 2)
        ) * (1 + 1e-9)

        ids = self._vectors.ids
        partial_scores = np.zeros(len(self._vectors.ids), np.int64)
        n_seed_lists = min(_SEED_LISTS, (np.count_nonzero(upper_bounds) + 1) // 2)
        self._traverse(
            partial_scores, list_ids[:n_seed_lists], query_weights[:n_seed_lists]
        )
        seeds = top_k_indices(partial_scores, ids, _SEEDS_PER_RESULT * k)
        threshold = (
            np.sort(self._vectors.scores(seeds, terms, weights))[-k]
            if len(seeds) >= k
            else -np.inf
        )

        # A vector that is in none of the essential lists cannot reach the threshold.
        n_essential = max(
            n_seed_lists, np.count_nonzero(remaining_bound[:-1] >= threshold)
        )
        self._traverse(
            partial_scores,
            list_ids[n_seed_lists:n_essential],
            query_weights[n_seed_lists:n_essential],
        )
        candidates = np.flatnonzero(
            partial_scores + remaining_bound[n_essential] >= threshold
        )
        scores = partial_scores[candidates]
        for step in range(n_essential, len(list_ids)):
            is_competitive = (
                np.minimum(
                    remaining_bound[step],
                    remaining_norm[step] * self._norms[candidates],
                )
                >= threshold - scores
            )
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            posting_rows, posting_weights = self._postings(list_ids[step])
            matched, positions = search_sorted_keys(posting_rows, candidates)
            scores[matched] += query_weights[step] * posting_weights[positions]
            self.postings_read += len(positions)
        top_indices = top_k_indices(scores, ids[candidates], k)
        return ids[candidates[top_indices]], scores[top_indices]

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        list_slice = slice(self._bounds[list_id], self._bounds[list_id + 1])
        return self._rows[list_slice], self._weights[list_slice]

    def _traverse(
        self,
        partial_scores: np.ndarray,
        list_ids: np.ndarray,
        query_weights: np.ndarray,
    ) -> None:
        for list_id, query_weight in zip(list_ids, query_weights):
            posting_rows, posting_weights = self._postings(list_id)
            np.add.at(partial_scores, posting_rows, query_weight * posting_weights)
            self.postings_read += len(posting_rows)


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return the suffix sums of ``values``, followed by a trailing 0."""
    return np.append(np.cumsum(values[::-1])[::-1], 0)
