"""Vectorized text and word operations on flat byte buffers, avoiding per-string Python objects."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trailsift.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    reduce_ranges,
    find_run_starts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process about this much text at a time so that array operations stay in the CPU cache.
SLICE_BYTES = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, it costs every task hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and keep only the input columns.

    Pass-through columns are temporarily renamed to avoid collisions with any the operator adds.
    """
    operator_cols = ("doc_id", "text", "source")
    names = [
        name if name in operator_cols else f"passing_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


class TextBuffer(NamedTuple):
    """Byte strings in a contiguous buffer. String ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def slices(self, target_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, Self]]:
        """Yield ``(row slice, chunk)`` pairs, with about ``target_bytes`` of whole texts each."""
        boundaries = [
            *find_run_starts(self.offsets[:-1] // target_bytes),
            len(self.offsets) - 1,
        ]
        for start, end in pairwise(boundaries):
            offsets = self.offsets[start : end + 1]
            data = self.data[offsets[0] : offsets[-1]]
            yield slice(start, end), type(self)(data, offsets - offsets[0])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``target_bytes`` of ``text``, never splitting a text."""
    pending, remaining = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining)) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cumulative_bytes[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], target_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in ``[first, last]``. Smaller bytes wrap around to large values."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    lanes = sliding_uint64(data)

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ mix64(remaining)
        )

    hashes = hash_lanes(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    range_ids, lane_indices = expand_ranges(tail_counts)
    range_ids = long_ranges[range_ids]
    lane_offsets = 8 * lane_indices + 8
    tail_hashes = hash_lanes(
        starts[range_ids] + lane_offsets, lengths[range_ids] - lane_offsets
    )
    hashes[long_ranges] += reduce_ranges(
        np.add, tail_hashes, lengths_to_offsets(tail_counts), np.uint64
    )
    return hashes


def hash_words(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, with A-Z lowercased, and each text's offsets into them."""
    hashes, counts = [], []
    for _, (data, offsets) in texts.slices():
        non_space = (data != ord(" ")) & ~in_byte_range(data, "\t", "\r")
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = non_space[1:] & non_space[:-1]
        mid_word[offsets] = False
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        lasts = np.flatnonzero(non_space & ~mid_word[1:])
        lowercased = data + in_byte_range(data, "A", "Z") * np.uint8(32)
        hashes.append(hash_byte_ranges(lowercased, starts, lasts + 1 - starts))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


class Segments(NamedTuple):
    """Texts split into dictionary-encoded segments, so each distinct segment is processed once."""

    distinct: TextBuffer
    kinds: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, split_after: np.ndarray) -> Self:
        """Split at text boundaries and after each byte ``i`` where ``split_after[i]`` is true."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = TextBuffer(texts.data, bounds).to_arrow().dictionary_encode()
        codes = encoded.indices.to_numpy()
        return cls(
            TextBuffer.of(encoded.dictionary),
            codes,
            bounds,
            bounds.searchsorted(texts.offsets),
        )
