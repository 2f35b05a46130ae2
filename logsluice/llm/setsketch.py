"""Word shingles and their SetSketches (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register stores the minimum of the elements' exponentially distributed hashes, quantized on a
logarithmic scale to fit in 16 bits. The sketch of a union is the element-wise maximum of the sketches, and
the probability that two sets have the same register value approximates their Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logsluice.llm.arrays import concat_ranges, mix64
from logsluice.llm.words import tokens, window_hashes

# Base, rate and maximum value given in the paper for two-byte registers.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = 65_535

_JACCARD_GRID = np.linspace(0, 1, 101)


class ShingleSets(NamedTuple):
    """Sets of shingle hashes in a flat array. Set ``i`` is the sorted slice ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def minima(self, n_hashes: int) -> np.ndarray:
        """Return each set's MinHash values for ``n_hashes`` hash functions. Empty sets get the maximum uint64."""
        is_nonempty = self.sizes() > 0
        starts = self.bounds[:-1][is_nonempty]
        min_hashes = np.full((len(is_nonempty), n_hashes), np.iinfo(np.uint64).max)
        for column, multiplier in enumerate(
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
        ):
            min_hashes[is_nonempty, column] = np.minimum.reduceat(
                self.hashes * multiplier, starts
            )
        return min_hashes


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-token shingles. A shorter text has one shingle, or none if it has no tokens."""
    words = tokens(texts)
    token_offsets = words.bounds()
    lengths = np.diff(token_offsets)
    # Zero-pad each text so that short texts still form a full shingle.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = words.hashes()
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes(padded, width)[
        concat_ranges(token_offsets[:-1] + np.arange(len(texts)) * width, counts)
    ]

    shingle_offsets = np.append(0, np.cumsum(counts))
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[shingle_offsets[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[is_first_occurrence],
        np.append(0, np.cumsum(is_first_occurrence))[shingle_offsets],
    )


def compute_sketches(shingle_sets: ShingleSets, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set. Empty sets get all zeros."""
    with np.errstate(divide="ignore"):
        exponential = -np.log1p(-(shingle_sets.minima(n_registers) / 2.0**64)) / _RATE
        return np.clip(
            np.floor(1 - np.log(exponential) / np.log(_BASE)), 0, _MAX_REGISTER_VALUE
        ).astype(np.uint16)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute one 64-bit LSH bucket key per band of ``band_size`` registers in each sketch."""
    bands = registers.reshape(len(registers), -1, band_size).astype(np.uint64)
    keys = mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for column in range(band_size):
        keys = mix64(keys + bands[:, :, column])
    return keys.view(np.int64)


class JointLikelihood:
    """The likelihood of sketch pairs as a function of Jaccard similarity, given their set cardinalities.

    It uses the counts of greater, smaller and equal registers, which gives a more accurate estimate
    than the fraction of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._outcomes = [
            compare(left, right).sum(axis=1, keepdims=True)
            for compare in (np.greater, np.less, np.equal)
        ]
        self._left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._ceiling = (
            np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        )[:, None]

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's similarity, to within 0.01."""
        return (
            self._ceiling[:, 0]
            * _JACCARD_GRID[
                self._log_likelihood(self._ceiling * _JACCARD_GRID).argmax(axis=1)
            ]
        )

    def evidence_against(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio of the estimate to the most likely similarity of at least ``threshold``."""
        mle = self.estimate()[:, None]
        constrained_mle = np.minimum(np.maximum(mle, threshold), self._ceiling)
        return (self._log_likelihood(mle) - self._log_likelihood(constrained_mle))[:, 0]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def probability_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_greater = probability_greater(self._left_share)
        p_less = probability_greater(1 - self._left_share)
        probabilities = (p_greater, p_less, 1 - p_greater - p_less)
        return sum(
            count * np.log(np.maximum(p, 1e-300))
            for count, p in zip(self._outcomes, probabilities)
        )
