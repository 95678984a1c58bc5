"""Vectorized tokenization of a batch of texts into dictionary-encoded words."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from trailsift.llm.arrays import lengths_to_offsets
from trailsift.llm.texts import TextBuffer, in_byte_range


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII alphanumerics or part of a non-ASCII character."""
    return (
        in_byte_range(data | np.uint8(32), "a", "z")
        | in_byte_range(data, "0", "9")
        | (data > 127)
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words with their byte ranges.

    Word ``i`` is ``spellings[kinds[i]]`` and spans bytes ``starts[i]`` to ``ends[i]``.
    Text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    spellings: pa.Array
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, word_mask: np.ndarray) -> Self:
        """Tokenize ``texts`` into runs of bytes selected by ``word_mask``, lowercasing A-Z."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        word_bytes = texts.data[word_mask]
        word_bytes += in_byte_range(word_bytes, "A", "Z") * np.uint8(32)
        encoded = (
            TextBuffer(word_bytes, lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            word_ids,
            starts,
            ends,
            starts.searchsorted(texts.offsets),
        )

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.kinds)) - self.offsets[:-1].repeat(
            np.diff(self.offsets)
        )
