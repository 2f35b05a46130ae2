"""A block-max inverted index (Ding and Suel, 2011) for exact nearest-neighbour search by cosine similarity."""

from __future__ import annotations

import numpy as np

from logsluice.llm.arrays import top_k_indices, group_ids_to_offsets, concat_ranges


class BlockMaxIndex:
    """Indexes sparse unit vectors in COO format: vector ``rows[i]`` has positive ``weights[i]`` for ``terms[i]``.

    Vectors are clustered into blocks by their highest-weight term, and each posting list stores its maximum weight
    per block. A search scores blocks in descending order of upper bound, until none can improve the top k.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ) -> None:
        by_weight = np.lexsort((terms, -weights, rows))
        unique_rows, top_term_indices = np.unique(rows[by_weight], return_index=True)
        self._row_at = unique_rows[
            np.argsort(terms[by_weight[top_term_indices]], kind="stable")
        ]
        slots = np.argsort(self._row_at)[np.searchsorted(unique_rows, rows)]
        self._block_size = block_size
        self._n_blocks = len(unique_rows) // block_size + 1

        # A segment is the part of one posting list that falls within one block.
        segments = terms.astype(np.int64) * self._n_blocks + slots // block_size
        order = np.argsort(segments, kind="stable")
        self._offsets = (slots[order] % block_size).astype(np.int16)
        self._weights = weights[order]
        segments, self._starts, self._lengths = np.unique(
            segments[order], return_index=True, return_counts=True
        )
        self._blocks, self._maxima = segments % self._n_blocks, np.maximum.reduceat(
            self._weights, self._starts
        )
        self._term_bounds = group_ids_to_offsets(segments // self._n_blocks, n_terms)
        self.blocks_opened = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and cosine similarities of the ``k`` nearest vectors that share a term with the query.

        Results are sorted by descending similarity, with ties broken by smaller row.
        """
        rows = np.zeros(0, np.int64)
        similarities = np.zeros(0)
        if not len(terms):
            return rows, similarities
        counts = self._term_bounds[terms + 1] - self._term_bounds[terms]
        segments = concat_ranges(self._term_bounds[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._n_blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        batch_size = 8
        while len(pending_blocks):
            batch_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            index_in_batch = np.full(self._n_blocks, -1)
            index_in_batch[batch_blocks] = np.arange(len(batch_blocks))
            selected = np.flatnonzero(index_in_batch[blocks] >= 0)
            lengths = self._lengths[segments[selected]]
            postings = concat_ranges(self._starts[segments[selected]], lengths)
            bins = (
                np.repeat(index_in_batch[blocks[selected]] * self._block_size, lengths)
                + self._offsets[postings]
            )
            scores = np.bincount(
                bins,
                np.repeat(query_weights[selected], lengths) * self._weights[postings],
            )
            matched = np.flatnonzero(scores)
            slots = (
                batch_blocks[matched // self._block_size] * self._block_size
                + matched % self._block_size
            )

            rows = np.append(rows, self._row_at[slots])
            similarities = np.append(similarities, scores[matched])
            top_k = top_k_indices(similarities, rows, k)
            rows = rows[top_k]
            similarities = similarities[top_k]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= similarities[-1]
                ]
            self.blocks_opened += len(batch_blocks)
            batch_size *= 4
        return rows, similarities
