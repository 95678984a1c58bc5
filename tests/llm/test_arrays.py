"""Test the array helpers and the key exchange against pure Python references."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from trailsift.llm import blocks
from trailsift.llm.arrays import distinct, sort_with_order
from trailsift.llm.routing import FAN_OUT
from trailsift.llm.texts import TextBuffer, rebatch_by_size, text_bytes, hash_words

examples = settings(max_examples=100, deadline=None, database=None, derandomize=True)


@examples
@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 5, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_packed_sort_is_stable(values):
    keys = np.array(values, np.uint64)
    assert sort_with_order(keys)[1].tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    unique, inverse = distinct(keys)
    assert unique.tolist() == sorted(set(values)) and unique[inverse].tolist() == values


@examples
@given(st.lists(st.text("aAbZ \t\n\x0b\x1c\0é", max_size=30), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(TextBuffer.of(pa.array(texts)))
    words = [word for text in texts for word in split_words(text)]
    assert [end - start for start, end in pairwise(offsets)] == [
        len(split_words(t)) for t in texts
    ]
    assert len({*zip(words, hashes)}) == len({*words}) == len({*hashes})


def test_rebatch_preserves_texts_and_order():
    texts = ["x" * size for size in (0, 5_000, 10, 10, 900, 0, 3_000, 1)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    rebatched = [table["text"].to_pylist() for table in rebatch_by_size(batches, 1_000)]
    assert sum(rebatched, []) == texts and len(rebatched) == 4


@pytest.mark.parametrize("fan_out", [2, 3, FAN_OUT])
def test_exchange_returns_global_word_counts_to_each_block(spark, fan_out):
    texts = [
        *(generate_text(seed, 400) for seed in range(12)),
        "hot " * 70_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts)).select("doc_id", text_bytes())

    def build_block(table):
        return 0, {"words": hash_words(TextBuffer.of(table["text"]))[0]}

    def count_words(block):
        keys, counts = np.unique(block["words"], return_counts=True)
        return keys, counts[:, None]

    def look_up_totals(_, block, responses):
        keys, inverse = distinct(block["words"])
        return {
            "doc_id": block["doc_id"],
            "totals": [blocks.decode_responses(keys, responses)[inverse, 0]],
        }

    word_blocks = blocks.make_blocks(docs, build_block, block_bytes=1)
    options = {"expected_keys": 5 * blocks.KEYS_PER_SHARD, "fan_out": fan_out}
    totals = blocks.exchange_keys(
        [word_blocks], count_words, blocks.summed, columns=(1, 1), **options
    )
    actual = blocks.map_blocks(
        [word_blocks, totals], look_up_totals, "doc_id long, totals array<long>"
    )
    counts = Counter(word for text in texts for word in split_words(text))
    expected = ([counts[word] for word in split_words(text)] for text in texts)
    assert dict(actual.collect()) == dict(enumerate(expected))
