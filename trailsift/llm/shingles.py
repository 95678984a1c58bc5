"""Word shingle sets, MinHash signatures and Jaccard similarity thresholds."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from trailsift.llm.arrays import (
    GOLDEN_GAMMA,
    count_in_ranges,
    derive_keys,
    mix64,
    lengths_to_offsets,
    range_indices,
)
from trailsift.llm.texts import TextBuffer, hash_words

_PRODUCT_BATCH_SIZE = 1 << 16


class ShingleSets(NamedTuple):
    """Sorted 64-bit hashes of each text's distinct shingles, delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of ``words``-word shingles by Jaccard similarity.

    Two sets match if their similarity is at least ``percent``. The false negative rate is at most
    ``miss_rate`` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for two sets to be compared."""
        p, n = self.percent / 100, self.coordinates
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    @property
    def prefix_length(self) -> int:
        """Prefix filter length: candidate signatures share one of this many of their rarest tokens."""
        return self.coordinates - self.min_matches + 1

    def is_reached(
        self, intersection_size: np.ndarray, size_sum: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def sets(self, texts: TextBuffer) -> ShingleSets:
        """Build the shingle set of each text.

        A text shorter than a shingle yields one shingle, and a text with no words yields none.
        """
        hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(lengths)) * self.words
        padded = np.zeros(len(hashes) + (len(lengths) + 1) * self.words, np.uint64)
        padded[range_indices(starts, lengths)] = hashes
        window_hashes = np.zeros(len(padded) - self.words, np.uint64)
        for position in range(self.words):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[position:][: len(window_hashes)]
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        shingles = mix64(window_hashes[range_indices(starts, counts)])
        distinct, _, offsets = count_in_ranges(shingles, lengths_to_offsets(counts))
        return ShingleSets(distinct, offsets)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute MinHash signatures, where each token hashes a coordinate and its minimum."""
        multipliers = derive_keys(self.seed, self.coordinates)[:, None] | 1
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        minima = np.zeros((self.coordinates, len(sets.offsets) - 1), np.uint64)
        batch_size = _PRODUCT_BATCH_SIZE // (len(sets.hashes) + 1) + 1
        for start in range(0, self.coordinates, batch_size):
            batch = slice(start, start + batch_size)
            permuted = multipliers[batch] * sets.hashes
            minima[batch, non_empty] = np.minimum.reduceat(
                permuted, sets.offsets[non_empty], axis=1
            )
        return mix64(minima ^ multipliers).T
