"""Run-length Burrows-Wheeler (BWT) index of one shard's passages (Gagie, Navarro and Prezza, 2018).

The index stores the BWT runs and the suffix array samples at their boundaries, but not the full
suffix array. Repetitive text has few runs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trailsift.llm.arrays import (
    lengths_to_offsets,
    build_predecessor_search,
    find_run_starts,
    sort_with_order,
)
from trailsift.llm.texts import TextBuffer

_SEPARATOR = 0


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by generalised prefix doubling, skipping those whose rank is already unique."""
    size = len(text)
    suffixes, rows = np.arange(size), np.arange(size)
    # Ranks start at 1; rank 0 is the sentinel past the end of the text.
    ranks = np.append(np.cumsum(np.bincount(text) > 0)[text], 0).astype(np.int32)
    rank_bits = int(ranks.max()).bit_length()
    depth = 1
    while len(rows):
        active_suffixes = suffixes[rows]
        ranks_per_key = (64 - size.bit_length() if depth == 1 else 63) // rank_bits
        keys = np.zeros(len(rows), np.int64)
        for i in range(ranks_per_key):
            keys <<= rank_bits
            keys |= ranks.take(active_suffixes + i * depth, mode="clip")
        # After the first round, keys are unsorted only within tied groups, which suits a merge sort.
        order = (
            sort_with_order(keys)[1] if depth == 1 else np.argsort(keys, kind="stable")
        )
        active_suffixes = active_suffixes[order]
        group_starts = find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(rows))
        suffixes[rows], ranks[active_suffixes] = active_suffixes, (
            rows[group_starts] + 1
        ).repeat(group_sizes)
        rows = rows[(group_sizes > 1).repeat(group_sizes)]
        rank_bits = size.bit_length()
        depth = depth * ranks_per_key
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix pair's common prefix length, capped at ``max_length`` and at passage ends."""
    lengths = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    for length in range(1, max_length + 1):
        symbols = text[left]
        matches = np.flatnonzero((symbols == text[right]) & (symbols != _SEPARATOR))
        active = active[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lengths[active] = length
    return lengths


class RunLengthIndex(NamedTuple):
    """Separator-terminated passages and the runs of their BWT.

    For each run, the index stores its first row (``run_rows``), the LF mapping of that row
    (``run_targets``), the text position of that row (``head_samples``), and the text position of
    the last row of the preceding run in LF order (``tail_samples``).
    """

    text: np.ndarray
    passage_ends: np.ndarray
    end_rows: np.ndarray
    run_rows: np.ndarray
    run_targets: np.ndarray
    head_samples: np.ndarray
    tail_samples: np.ndarray

    @classmethod
    def of(cls, passages: TextBuffer) -> "RunLengthIndex":
        text = np.insert(
            passages.data.astype(np.int16) + 1, passages.offsets[1:], _SEPARATOR
        )
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        run_rows = find_run_starts(bwt)
        run_lengths = np.diff(run_rows, append=len(text))
        symbol_order = np.argsort(bwt[run_rows], kind="stable")
        run_targets, tail_samples = np.empty((2, len(run_rows)), np.int64)
        run_targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[:-1]
        tail_samples[symbol_order] = np.roll(
            suffixes[run_rows + run_lengths - 1][symbol_order], 1
        )
        passage_ends = np.flatnonzero(text == _SEPARATOR)
        end_rows = np.argsort(suffixes[: len(passage_ends)])
        return cls(
            text,
            passage_ends,
            end_rows,
            run_rows,
            run_targets,
            suffixes[run_rows],
            tail_samples,
        )

    def matching_statistics(
        self, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all passages through the index in lockstep, from last byte to first.

        Each step yields the active passages, the rows of their suffixes, and the longest common
        prefix (LCP) length of each suffix with the previous row, capped at ``max_length``. Within
        a run, both suffixes are preceded by the same byte, so the LCP grows by one. At a run head,
        the previous row becomes a sampled run tail, so the LCP is computed from the text.
        """
        head_lcps = _common_prefix_lengths(
            self.text, self.head_samples - 1, self.tail_samples - 1, max_length
        )
        find_run = build_predecessor_search(self.run_rows, len(self.text))
        passage_lengths = np.diff(self.passage_ends, prepend=-1) - 1
        passage_ids = np.argsort(-passage_lengths, kind="stable")
        rows = self.end_rows[passage_ids]
        lcps = np.zeros(len(passage_ids), np.int32)
        for num_active in np.bincount(passage_lengths)[::-1].cumsum()[-2::-1]:
            runs = find_run(rows[:num_active])
            offsets_in_run = rows[:num_active] - self.run_rows[runs]
            lcps = np.where(
                offsets_in_run > 0,
                np.minimum(lcps[:num_active] + 1, max_length),
                head_lcps[runs],
            )
            rows = self.run_targets[runs] + offsets_in_run
            yield passage_ids[:num_active], rows, lcps


def find_repeated_windows(
    passages: TextBuffer, ranks: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions whose ``width``-byte window occurs in a passage of smaller rank."""
    index = RunLengthIndex.of(passages)
    byte_rows = np.empty(len(passages.data), np.int32)
    row_ranks = np.zeros(len(index.text), ranks.dtype)
    matches_previous = np.zeros(len(index.text), bool)
    for step, (passage_ids, rows, lcps) in enumerate(
        index.matching_statistics(width), 1
    ):
        byte_rows[passages.offsets[passage_ids + 1] - step] = rows
        row_ranks[rows], matches_previous[rows] = ranks[passage_ids], lcps == width
    # All occurrences of a window form a group of consecutive rows linked by full-width matches.
    group_starts = np.flatnonzero(~matches_previous)
    min_ranks = np.minimum.reduceat(row_ranks, group_starts).repeat(
        np.diff(group_starts, append=len(row_ranks))
    )
    return (min_ranks < row_ranks)[byte_rows]
