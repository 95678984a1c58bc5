"""Byte-level BPE from a rank file, applied once to each distinct word of a batch."""

import base64
from array import array
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np

from trailsift.functions.text import WHITE_SPACE
from trailsift.llm.arrays import lengths_to_offsets, range_indices
from trailsift.llm.texts import Segments, TextBuffer, sliding_uint64, in_byte_range

if TYPE_CHECKING:
    from tiktoken import Encoding

# Pre-tokenization pattern that GPT-2-style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent to SPLIT_PATTERN once a text is split before the last character of each non-trailing
# whitespace run. It omits the lookahead, which overflows the stack on long runs.
WORD_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")

# Non-ASCII characters that these patterns match as whitespace.
_NON_ASCII_SPACES = [space for space in WHITE_SPACE if not space.isascii()]


@dataclass(frozen=True)
class BytePairVocabulary:
    """BPE token ranks. The ID after the highest rank is the end-of-document token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairVocabulary":
        """Load one base64 token and rank per line. Tasks receive the ranks, not the path."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self, pattern: str = SPLIT_PATTERN) -> "Encoding":
        from tiktoken import Encoding

        return Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _whitespace_byte_lengths(data: np.ndarray) -> np.ndarray:
    """Return the length of the whitespace character starting at each byte or 0, plus a final 0."""
    widths = np.append(
        (data == ord(" ")) | in_byte_range(data, "\t", "\r"), False
    ).astype(np.uint8)
    lead_positions = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) < 3))
    byte_windows = sliding_uint64(data)[lead_positions]
    for space in map(str.encode, _NON_ASCII_SPACES):
        is_space = byte_windows % (1 << 8 * len(space)) == int.from_bytes(
            space, "little"
        )
        widths[lead_positions[is_space]] = len(space)
    return widths


def encode_texts(
    encoding: "Encoding", texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token IDs and per-text offsets, as if each text were encoded whole.

    The split pattern always splits before a whitespace character followed by non-whitespace, so
    the segments between those boundaries can be encoded independently by an encoding that uses
    ``WORD_PATTERN``. Invalid UTF-8 is replaced with U+FFFD.
    """
    widths = _whitespace_byte_lengths(texts.data)
    space_positions = np.flatnonzero(widths)
    is_boundary = np.zeros(len(widths), bool)
    is_interior_non_space = widths == 0
    is_interior_non_space[texts.offsets] = False
    is_boundary[space_positions] = is_interior_non_space[
        space_positions + widths[space_positions]
    ]
    words = Segments.of(texts, is_boundary[1:-1])

    token_ids, word_ends = array("I"), array("q", [0])
    for word in words.distinct.to_arrow().to_numpy(zero_copy_only=False):
        token_ids.extend(encoding.encode_ordinary(word.decode(errors="replace")))
        word_ends.append(len(token_ids))
    word_offsets = np.asarray(word_ends)
    lengths = np.diff(word_offsets)[words.kinds]
    encoded = np.asarray(token_ids)[range_indices(word_offsets[words.kinds], lengths)]
    return encoded, lengths_to_offsets(lengths)[words.text_offsets]
