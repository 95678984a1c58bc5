"""Vectorized sentence splitting and hashing of word and word-prefix features."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailsift.llm.arrays import mix64, lengths_to_offsets, range_indices
from trailsift.llm.texts import TextBuffer, hash_byte_ranges
from trailsift.llm.words import TokenizedWords, word_byte_mask

# Byte lengths of the prefixes used as stems of longer words, so that inflections share features.
STEM_BYTES = (4, 5, 6, 7, 8)

# Lead byte to sequence length, for the UTF-8 ranges that contain punctuation, symbols and emoji.
_SYMBOL_RANGES = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def _letter_mask(data: np.ndarray) -> np.ndarray:
    in_word = word_byte_mask(data)
    for lead_byte, length in _SYMBOL_RANGES.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_word


def _find_sentence_breaks(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of line feeds and of whitespace that follows '.', '!' or '?'."""
    is_break = data == ord("\n")
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_break[1:] |= is_terminator[:-1] & (data[1:] <= ord(" "))
    return np.flatnonzero(is_break)


class Sentences(NamedTuple):
    """Sentence boundaries for a batch of texts.

    Sentence ``i`` spans words ``bounds[i]:bounds[i + 1]`` and is never empty. Text ``t`` spans
    sentences ``offsets[t]:offsets[t + 1]``.
    """

    words: TokenizedWords
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> Self:
        """Split texts into sentences. The texts must be valid UTF-8."""
        words = TokenizedWords.of(texts, _letter_mask(texts.data))
        bounds = np.union1d(
            words.starts.searchsorted(_find_sentence_breaks(texts.data)), words.offsets
        )
        return cls(words, bounds, bounds.searchsorted(words.offsets))

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets where each given sentence's first word starts and last word ends."""
        return (
            self.words.starts[self.bounds[indices]],
            self.words.ends[self.bounds[indices + 1] - 1],
        )


def hash_word_features(words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted spelling IDs paired with the 64-bit hashes of each spelling and its stems."""
    data, offsets = TextBuffer.of(pc.utf8_lower(words.spellings.cast(pa.string())))
    lengths = np.diff(offsets)
    spelling_ids, feature_types = np.nonzero(lengths[:, None] > [0, *STEM_BYTES])
    is_whole_word = feature_types == 0
    feature_lengths = np.where(
        is_whole_word, lengths[spelling_ids], np.array([0, *STEM_BYTES])[feature_types]
    )
    hashes = hash_byte_ranges(data, offsets[spelling_ids], feature_lengths)
    hashes[is_whole_word] = mix64(hashes[is_whole_word])
    return spelling_ids, hashes.view(np.int64)


def features_by_segment(
    words: TokenizedWords,
    bounds: np.ndarray,
    spelling_ids: np.ndarray,
    feature_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ID and feature ID for every feature of every word.

    Segments are the word ranges between consecutive ``bounds``. ``spelling_ids`` (sorted) and
    ``feature_ids`` are parallel arrays that map each spelling to its features.
    """
    counts = np.bincount(spelling_ids, minlength=len(words.spellings))
    features_per_word = counts[words.kinds]
    segment_ids = (
        np.arange(len(bounds) - 1).repeat(np.diff(bounds)).repeat(features_per_word)
    )
    return (
        segment_ids,
        feature_ids[
            range_indices(lengths_to_offsets(counts)[words.kinds], features_per_word)
        ],
    )
