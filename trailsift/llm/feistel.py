"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate at any index."""

from collections.abc import Callable

import numpy as np

from trailsift.llm.arrays import derive_keys, mix64

_NUM_ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the next power of four, restricted to ``size`` by cycle-walking.

    An out-of-range value is re-encrypted until it is in range, which takes fewer than four
    iterations on average (Black and Rogaway, 2002).
    """

    def __init__(self, size: int, seed: int):
        self._size = size
        self._half_bits = ((max(size, 2) - 1).bit_length() + 1) // 2
        self._mask = (1 << self._half_bits) - 1
        self._keys = derive_keys(seed, _NUM_ROUNDS)

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._encipher)

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._decipher)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) & self._mask)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & self._mask), left
        return left << self._half_bits | right

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if len(values) and not 0 <= values.min() <= values.max() < self._size:
            raise ValueError(f"values must lie between 0 and {self._size - 1}")
        values = values.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
