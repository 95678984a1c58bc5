"""Hash word n-grams into buckets with CRC-32, using a head/tail vocabulary split.

A few frequent words and bigrams (the head) make up most of any corpus. Their CRC states and
buckets are precomputed, broadcast, and looked up by exact byte match. Other words are hashed from
their bytes, and other n-grams extend the CRC state of their prefix. Both paths produce the
checksum of the space-joined words, so the head affects performance but never the bucket.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trailsift.llm.checksums import ChecksumCombiner, compute_checksums
from trailsift.llm.texts import (
    TextBuffer,
    limit_arrow_batches,
    rebatch_by_size,
    text_bytes,
)
from trailsift.llm.words import TokenizedWords, word_byte_mask
from trailsift.stores.scratch import materialize, release

# Text is hashed in batches of this size, so that distinct words are a small fraction of all words.
GROUP_BYTES = 2 << 20

_MAX_HEAD_ENTRY_BYTES = 64
_COUNTS_SCHEMA = pa.schema({"entry": pa.binary(), "count": pa.int64()})


def _split_words(texts: TextBuffer) -> TokenizedWords:
    return TokenizedWords.of(texts, word_byte_mask(texts.data))


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _pair_keys(first_ids: np.ndarray, second_ids: np.ndarray) -> pa.Array:
    """Pack each pair of ids into one key, which is negative if either id is negative."""
    return pa.array(first_ids << 32 | second_ids)


@dataclass(frozen=True)
class HeadVocabulary:
    """Precomputed CRC states of frequent words, and CRC states and buckets of frequent bigrams."""

    buckets: int
    words: pa.Array
    word_states: np.ndarray
    pairs: pa.Array
    pair_states: np.ndarray
    pair_buckets: np.ndarray
    joiner: ChecksumCombiner

    @classmethod
    def of(cls, entries: pa.Array, buckets: int) -> Self:
        """Build the vocabulary from words and space-separated bigrams."""
        words = pc.split_pattern(entries, " ").flatten().unique()
        bigrams = entries.filter(pc.match_substring(entries, " "))
        word_ids = _lookup_indices(pc.split_pattern(bigrams, " ").flatten(), words)
        keys = _pair_keys(word_ids[::2], word_ids[1::2])
        states = compute_checksums(bigrams)
        word_states = compute_checksums(words)
        return cls(
            buckets,
            words,
            word_states,
            keys,
            states,
            states % buckets,
            ChecksumCombiner(),
        )

    def hash_ngrams(
        self, texts: TextBuffer, max_n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket of the n-gram ending at each word (one row per n) and the text offsets.

        Positions with too few preceding words in their text get the sentinel ``self.buckets``.
        """
        words = _split_words(texts)
        head_ids = _lookup_indices(words.spellings, self.words)
        in_head = head_ids >= 0
        states = np.empty(len(head_ids), np.uint32)
        states[in_head] = self.word_states[head_ids[in_head]]
        states[~in_head] = compute_checksums(words.spellings.filter(~in_head))
        lengths = np.diff(TextBuffer.of(words.spellings).offsets)
        space_prefixed = self.joiner.join(
            np.full_like(states, zlib.crc32(b" ")), states, lengths
        )

        def append_word(prefix_states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
            return self.joiner.join(
                prefix_states, space_prefixed[word_ids], lengths[word_ids] + 1
            )

        bucket_ids = np.empty((max_n, len(words.kinds)), np.int64)
        bucket_ids[0] = (states % self.buckets)[words.kinds]
        if max_n > 1:
            prev_ids = np.roll(words.kinds, 1)
            bigram_ids = _lookup_indices(
                _pair_keys(head_ids[prev_ids], head_ids[words.kinds]), self.pairs
            )
            head = np.flatnonzero(bigram_ids >= 0)
            tail = np.flatnonzero(bigram_ids < 0)
            ngram_states = np.empty(len(bigram_ids), np.uint32)
            ngram_states[head] = self.pair_states[bigram_ids[head]]
            ngram_states[tail] = append_word(states[prev_ids[tail]], words.kinds[tail])
            bucket_ids[1, head] = self.pair_buckets[bigram_ids[head]]
            bucket_ids[1, tail] = ngram_states[tail] % self.buckets
            for bucket_row in bucket_ids[2:]:
                ngram_states = append_word(np.roll(ngram_states, 1), words.kinds)
                bucket_row[:] = ngram_states % self.buckets
        bucket_ids[words.places() < np.arange(max_n)[:, None]] = self.buckets
        return bucket_ids, words.offsets


def _count_repeated_entries(texts: TextBuffer) -> pa.Table:
    """Count the short words and bigrams that occur more than once in ``texts``."""
    words = _split_words(texts)
    has_previous = words.places() > 0
    bigrams = _pair_keys(
        np.roll(words.kinds, 1)[has_previous], words.kinds[has_previous]
    ).value_counts()
    bigrams = bigrams.filter(pc.greater(bigrams.field("counts"), 1))
    bigram_words = map(
        words.spellings.take, np.divmod(bigrams.field("values").to_numpy(), 1 << 32)
    )
    entries = pa.concat_arrays(
        [words.spellings, pc.binary_join_element_wise(*bigram_words, b" ")]
    )
    counts = np.concatenate(
        [np.bincount(words.kinds), bigrams.field("counts").to_numpy()]
    )
    is_short = pc.binary_length(entries).to_numpy() <= _MAX_HEAD_ENTRY_BYTES
    return pa.table([entries, counts], schema=_COUNTS_SCHEMA).filter(
        is_short & (counts > 1)
    )


def fit_head_vocabulary(
    docs: DataFrame, buckets: int, max_entries: int = 200_000
) -> HeadVocabulary:
    """Select the words and bigrams with at least ``1 / max_entries`` of the counted occurrences.

    At most ``max_entries`` entries of up to 64 bytes each can qualify, which bounds the size of
    both the per-task running counts and the broadcast.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _COUNTS_SCHEMA.empty_table()
        for batch in rebatch_by_size(batches, GROUP_BYTES):
            combined = pa.concat_tables(
                [totals, _count_repeated_entries(TextBuffer.of(batch["text"]))]
            )
            summed = combined.group_by("entry", use_threads=False).aggregate(
                [("count", "sum")]
            )
            counts = summed["count_sum"].to_numpy()
            totals = pa.table([summed["entry"], counts], schema=_COUNTS_SCHEMA)
            totals = totals.filter(counts * max_entries >= counts.sum())
        yield from totals.to_batches()

    limit_arrow_batches(docs.sparkSession)
    partial_df = docs.select(text_bytes()).mapInArrow(
        count_partition, "entry binary, count long"
    )
    counts_df = materialize(
        partial_df.groupBy("entry").agg(F.sum("count").alias("count")), "head"
    )
    total = counts_df.agg(F.sum("count")).scalar()
    frequent = (
        counts_df.filter(col("count") * float(max_entries) >= total)
        .select("entry")
        .toArrow()
    )
    release(counts_df)
    return HeadVocabulary.of(
        frequent["entry"].cast(pa.binary()).combine_chunks(), buckets
    )
