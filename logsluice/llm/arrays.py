"""NumPy helpers for ragged arrays: variable-length lists stored as one flat array plus offsets."""

from __future__ import annotations

import numpy as np


def group_ids_to_offsets(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Convert sorted ``group_ids`` below ``n_groups`` to offsets; group ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.searchsorted(group_ids, np.arange(n_groups + 1))


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the group id of each element, given the length of each group."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def search_sorted_keys(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_keys`` and the first index of each match."""
    indices = np.searchsorted(sorted_keys, queries)
    found = (
        sorted_keys.take(indices, mode="clip") == queries
        if len(sorted_keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in descending order, breaking ties by smaller id."""
    candidates = np.arange(len(scores))
    if len(scores) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
