"""Document statistics that distinguish prose from all-caps, lists, noise and keyword stuffing."""

import numpy as np

from trailsift.llm.arrays import GOLDEN_GAMMA, count_in_ranges, reduce_ranges
from trailsift.llm.texts import TextBuffer, in_byte_range, hash_words

STATISTICS = (
    "log_words",
    "log_bytes_per_word",
    "log_words_per_line",
    "capital_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "symbol_share",
    "distinct_word_share",
    "distinct_pair_share",
    "commonest_word_share",
    "stutter_share",
)


def _count_byte_classes(texts: TextBuffer) -> list[np.ndarray]:
    """Count newlines, uppercase letters, digits, ``.,``, ``!?`` and other ASCII symbols per text."""
    data = texts.data
    masks = [
        data == ord("\n"),
        in_byte_range(data, "A", "Z"),
        in_byte_range(data, "0", "9"),
        (data == ord(".")) | (data == ord(",")),
        (data == ord("!")) | (data == ord("?")),
    ]
    is_classified = np.logical_or.reduce([in_byte_range(data, "a", "z"), *masks])
    masks.append(in_byte_range(data, "!", "~") & ~is_classified)
    return [reduce_ranges(np.add, mask, texts.offsets, np.int32) for mask in masks]


def _count_word_repeats(words: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Count distinct words, distinct bigrams, top-word repeats and consecutive repeats per text."""
    previous = np.roll(words, 1)
    previous[offsets[offsets < len(words)]] = 0
    _, counts, word_offsets = count_in_ranges(words, offsets)
    _, _, bigram_offsets = count_in_ranges(previous * GOLDEN_GAMMA + words, offsets)
    return [
        np.diff(word_offsets),
        np.diff(bigram_offsets),
        reduce_ranges(np.maximum, counts - 1, word_offsets),
        reduce_ranges(np.add, words == previous, offsets),
    ]


def compute_text_statistics(texts: TextBuffer) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. An empty text produces a row of zeros."""
    rows = []
    for _, chunk in texts.slices():
        hashes, offsets = hash_words(chunk)
        n_bytes, n_words = np.maximum(np.diff(chunk.offsets), 1), np.maximum(
            np.diff(offsets), 1
        )
        n_newlines, *class_counts = _count_byte_classes(chunk)
        columns = [
            np.log(n_words),
            np.log(n_bytes / n_words),
            np.log(n_words / (n_newlines + 1)),
            *(count / n_bytes for count in class_counts),
            *(count / n_words for count in _count_word_repeats(hashes, offsets)),
        ]
        rows.append(np.stack(columns, axis=1))
    return np.concatenate(rows)
