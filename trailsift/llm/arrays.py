"""NumPy helpers for hashing, keyed random numbers and ragged ranges, for use inside tasks."""

from collections.abc import Callable

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values bijectively with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def derive_keys(seed: int, count: int) -> np.ndarray:
    """Derive ``count`` pseudorandom 64-bit keys deterministically from the seed."""
    return mix64(
        mix64(np.array([seed % 2**64], np.uint64)) + np.arange(count, dtype=np.uint64)
    )


def uniform(keys: np.ndarray) -> np.ndarray:
    """Return a uniform sample in the open interval (0, 1) per key, deterministic across tasks."""
    return ((mix64(keys) >> 12) + 0.5) / 2.0**52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the range ID and the position within that range for every element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) - lengths_to_offsets(lengths)[range_ids]


def range_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, starting with 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return them with their original indices.

    Sorting each key's high bits packed with its index is several times faster than ``argsort``,
    which is then needed only to reorder keys that tie on those bits.
    """
    index_bits = len(keys).bit_length()
    leading_zeros = 64 - int(keys.max(initial=1)).bit_length()
    packed = keys.astype(np.uint64) << leading_zeros >> index_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        tiebreak_order = np.argsort(keys, kind="stable")
        return keys[tiebreak_order], order[tiebreak_order]
    return keys, order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse index of each input key."""
    keys, order = sort_with_order(keys)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return keys[is_first], inverse


def reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each range with ``ufunc``. Offsets must cover all values; empty ranges yield 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros(len(offsets) - 1, dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=dtype)
    return reduced


def count_in_ranges(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each range, their counts, and the new range offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    run_starts = find_run_starts(
        values, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    )
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, offsets),
    )


def build_predecessor_search(
    members: np.ndarray, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup for the index of the last sorted member <= each value below ``size``.

    Uses rank queries on a bit vector, which take constant time and ``size / 4`` bytes of memory.
    """
    words = np.zeros(size // 64 + 1, np.uint64)
    np.add.at(words, members >> 6, np.uint64(1) << (members & 63).astype(np.uint64))
    base_ranks = lengths_to_offsets(np.bitwise_count(words)) - 1

    def find_predecessors(values: np.ndarray) -> np.ndarray:
        word_indices = values >> 6
        shifts = (~values & 63).astype(np.uint8)
        return base_ranks[word_indices] + np.bitwise_count(
            words[word_indices] << shifts
        )

    return find_predecessors
