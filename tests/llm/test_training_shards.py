import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trailsift.llm import queries
from trailsift.llm.byte_pairs import WORD_PATTERN, BytePairVocabulary, encode_texts
from trailsift.llm.feistel import FeistelPermutation
from trailsift.llm.texts import TextBuffer
from trailsift.llm.training_shards import (
    read_sequences,
    shard_name,
    write_training_shards,
)


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.load(queries.tokenizer_file(queries.BYTE_PAIR_RANKS_FILE))


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return vocabulary.encoding()


@pytest.fixture(scope="module")
def word_encoding(vocabulary):
    return vocabulary.encoding(WORD_PATTERN)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    values = np.arange(size)
    slots = permutation.forward(values)
    assert np.array_equal(np.sort(slots), values)
    assert np.array_equal(permutation.inverse(slots), values)


def test_permutation_shuffles_by_seed_and_rejects_out_of_range_values():
    values = np.arange(10_000)
    first, second = (
        FeistelPermutation(10_000, seed).forward(values) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([values, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )
    with pytest.raises(ValueError, match="between 0 and 9"):
        FeistelPermutation(10, 1).forward(np.array([10]))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("as' 1.\n\t\x1c\x85\xa0 　é🔒", max_size=20), min_size=1))
def test_per_word_encoding_matches_whole_text_encoding(encoding, word_encoding, texts):
    ids, offsets = encode_texts(word_encoding, TextBuffer.of(pa.array(texts)))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encoding.encode_ordinary(text) for text in texts]


def test_long_whitespace_runs_encode_losslessly(word_encoding):
    text = f"a{' ' * 2_000_000}b{'\t' * 1_100_000}c"
    ids, _ = encode_texts(word_encoding, TextBuffer.of(pa.array([text])))
    assert word_encoding.decode(ids.tolist()) == text


@pytest.mark.usefixtures("many_partitions")
def test_shards_contain_full_token_stream_in_slot_order(
    spark, vocabulary, encoding, tmp_path
):
    texts = [
        *(generate_text(seed, seed) for seed in range(60)),
        generate_text(0, 8_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(None, "First of all."), *enumerate(texts), (len(texts) - 1, texts[-1])]
    token_stream = [
        i
        for _, t in rows
        for i in [*encoding.encode_ordinary(t or ""), vocabulary.end_id]
    ]

    def write_shards(dir_name, num_partitions):
        docs = with_conflicting_columns(documents(spark, rows, num_partitions))
        manifest = write_training_shards(
            docs, vocabulary, f"{tmp_path}/{dir_name}", 50, 32, seed=3
        )
        shard_ids = range(manifest.shard_count)
        return manifest, [
            (tmp_path / dir_name / shard_name(shard_id)).read_bytes()
            for shard_id in shard_ids
        ]

    manifest, shards = write_shards("first", 3)
    assert manifest.token_count == len(token_stream) and {*map(len, shards[:-1])} == {
        32 * 50 * 2
    }
    by_slot = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 50)
    restored = (
        by_slot[manifest.permutation.forward(np.arange(len(by_slot)))].ravel().tolist()
    )
    assert restored == token_stream + [vocabulary.end_id] * (-len(token_stream) % 50)
    assert write_shards("second", 1) == (manifest, shards)
    with pytest.raises(FileExistsError):
        write_shards("first", 3)

    # Deliberately corrupt the first shard: a reader resuming past it must never open it.
    (tmp_path / "first" / shard_name(0)).write_bytes(b"cut")
    resumed = sorted(
        read_sequences(spark, f"{tmp_path}/first", start_slot=40).collect()
    )
    assert [row.slot for row in resumed] == list(range(40, len(by_slot)))
    assert b"".join(row.tokens for row in resumed) == by_slot[40:].tobytes()
    with pytest.raises(Exception, match="has the wrong size"):
        read_sequences(spark, f"{tmp_path}/first").collect()


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    output_dir = tmp_path / "a b%é"
    assert (
        write_training_shards(
            documents(spark, []), vocabulary, str(output_dir)
        ).shard_count
        == 0
    )
    assert read_sequences(spark, str(output_dir)).collect() == [] and any(
        output_dir.iterdir()
    )


def test_training_sequences_cover_all_sample_corpus_tokens(spark, encoding, sample_dir):
    texts = queries.read_table(spark, sample_dir, "documents").select("text").collect()
    rows = queries.training_sequences(spark, sample_dir).collect()
    assert sum(r.n_tokens for r in rows) == sum(
        len(encoding.encode(t)) + 1 for (t,) in texts
    )
    assert (
        {row.slot for row in rows}
        == {row.sequence_id for row in rows}
        == {*range(len(rows))}
    )
