"""CRC-32 of byte strings, and of their concatenations without rereading the bytes.

CRC-32 is linear in its state: ``crc(a + b) = advance(crc(a), len(b)) ^ crc(b)``, where
``advance`` updates the state with the given number of zero bytes.
"""

import zlib

import numpy as np
import pyarrow as pa

_DIGIT_BITS = 5
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_LENGTH_DIGITS = 7

# A 32-bit linear map is stored as four 256-entry lookup tables, one per input byte.
_MAP_SIZE = 4 * 256


def compute_checksums(strings: pa.Array) -> np.ndarray:
    """Compute the CRC-32 of each byte string."""
    return np.fromiter(
        map(zlib.crc32, strings.to_numpy(zero_copy_only=False)), np.uint32
    )


def _apply_linear_maps(
    maps: np.ndarray, states: np.ndarray, map_indices: np.ndarray | int = 0
) -> np.ndarray:
    """Apply to each state the linear map selected by ``map_indices``."""
    offsets = map_indices * _MAP_SIZE
    result = np.zeros_like(states)
    for byte in range(4):
        result ^= maps[256 * byte :].take(offsets + (states >> 8 * byte & 255))
    return result


class ChecksumCombiner:
    """Combines CRC-32 values using precomputed maps for each base-32 digit of a length."""

    def __init__(self):
        identity = np.concatenate(
            [np.arange(256, dtype=np.uint32) << 8 * i for i in range(4)]
        )
        step = np.array(
            [zlib.crc32(b"\0", state) for state in identity.tolist()], np.uint32
        )
        step ^= zlib.crc32(b"\0")
        self._digits = []
        for _ in range(_LENGTH_DIGITS):
            powers = [identity]
            for _ in range(1 << _DIGIT_BITS):
                powers.append(_apply_linear_maps(step, powers[-1]))
            step = powers.pop()
            self._digits.append(np.concatenate(powers))

    def join(
        self,
        prefix_crcs: np.ndarray,
        suffix_crcs: np.ndarray,
        suffix_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the CRC-32 of each ``prefix + suffix`` from their CRCs and the suffix length."""
        states = _apply_linear_maps(
            self._digits[0], prefix_crcs, suffix_lengths & _DIGIT_MASK
        )
        long_rows = np.flatnonzero(suffix_lengths > _DIGIT_MASK)
        remaining = suffix_lengths[long_rows]
        for maps in self._digits[1:]:
            remaining = remaining >> _DIGIT_BITS
            states[long_rows] = _apply_linear_maps(
                maps, states[long_rows], remaining & _DIGIT_MASK
            )
        return states ^ suffix_crcs
