import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailsift.llm import queries
from trailsift.llm.piece_lattice import sample_pieces
from trailsift.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces
from trailsift.llm.texts import TextBuffer


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def sample(vocabulary):
    trie = vocabulary.trie()
    weights = vocabulary.log_weights(0.2)

    def sample_segmentations(texts):
        keys = np.random.default_rng(0).integers(2**63, size=len(texts))
        prepared = vocabulary.prepare(TextBuffer.of(pa.array(texts)))
        ids, offsets = sample_pieces(trie, weights, prepared, keys)
        return [tuple(piece_ids.tolist()) for piece_ids in np.split(ids, offsets[1:-1])]

    return sample_segmentations


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


def test_segmentations_are_sampled_in_proportion_to_their_weights(
    vocabulary, library, sample
):
    paths = list(enumerate_segmentations(library, "▁there▁é"))
    weights = [
        math.exp(vocabulary.log_weights(0.2)[list(path)].sum()) for path in paths
    ]
    counts = Counter(sample(["there é"] * 40_000))
    assert counts.keys() <= {*paths} and len(counts) > 20
    expected = [weight / sum(weights) for weight in weights]
    assert [counts[path] / 40_000 for path in paths] == pytest.approx(
        expected, abs=0.007
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(max_size=30) | st.text(" ▁\r\nthe<s>", max_size=30), min_size=1)
)
def test_sampled_pieces_round_trip_through_sentencepiece(library, sample, texts):
    assert [library.decode(list(ids)) for ids in sample(texts)] == texts


def test_encoding_is_lossless_and_deterministic_per_key_and_seed(spark, vocabulary):
    texts = [
        *[generate_text(0, 200)] * 5,
        generate_text(1, 150_000),
        "ab" * 3_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "No id.")]

    def encode(num_partitions, seed):
        docs = with_conflicting_columns(
            documents(spark, rows, num_partitions), "piece_ids"
        )
        return encode_pieces(docs, vocabulary, seed=seed)

    encoded = to_multiset(encode(3, seed=1).select("doc_id", "piece_ids"))
    assert encoded == to_multiset(encode(1, seed=1).select("doc_id", "piece_ids"))
    assert encoded != to_multiset(encode(3, seed=2).select("doc_id", "piece_ids"))
    assert len({ids for doc_id, ids in encoded if doc_id in range(5)}) == 5
    assert {(7, None), (8, ())} <= encoded.keys()
    decoded_df = decode_pieces(encode(2, seed=1).drop("text"), vocabulary)
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(rows)


def test_decode_accepts_empty_input_and_rejects_out_of_vocabulary_ids(
    spark, vocabulary
):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
    invalid_df = spark.createDataFrame([([1, 40_000],)], "piece_ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_pieces(invalid_df, vocabulary).collect()


def test_sample_corpus_round_trips_through_sentencepiece(spark, library, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = queries.sampled_pieces(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert library.decode(row.piece_ids) == row.text and row.n_pieces == len(
            row.piece_ids
        )
