"""Check queries that have a SQL equivalent against DuckDB, and test the pipeline end to end."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailsift.llm import queries
from trailsift.llm.pieces import PieceVocabulary, decode_pieces

ENCODED_COLUMNS = ["copy", "piece_ids", "n_pieces"]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.largest_inner_products, queries.LARGEST_INNER_PRODUCTS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["largest_inner_products", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    result = query(spark, sample_dir)
    assert result.columns == expected.columns and to_multiset(result) == to_multiset(
        expected.fetchall()
    )


@pytest.fixture
def apply_stage(spark, sample_dir):
    """Return a helper that runs a stage with conflicting columns and checks they are preserved."""

    def apply(stage, rows):
        docs = with_conflicting_columns(
            documents(spark, rows), "score", "size", "copies", "n_lines"
        )
        docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes
        for row in (output_rows := result.collect()):
            assert row.n_chars == (None if row.text is None else len(row.text))
            assert {*row[3:-1]} == {"extra"}
        return [row[:3] for row in output_rows]

    return apply


def test_filter_quality_drops_low_quality_documents(apply_stage, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    retained_ids = {
        row[0]
        for row in apply_stage(corpus_pipeline.filter_quality, [*rows, (None, None)])
    }
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels
    ) > 0.98 * len(labels)


def test_drop_repeated_lines_trims_text_and_drops_emptied_documents(apply_stage):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    rows = [
        (1, first),
        (2, f"{replace_random_words(first, 0, 1)}\n{second}"),
        (3, f"{second}\n"),
        (4, None),
    ]
    result = apply_stage(corpus_pipeline.drop_repeated_lines, rows)
    assert to_multiset(row[:2] for row in result) == to_multiset(
        [(1, first), (2, second), (4, None)]
    )


def test_drop_near_copies_keeps_lowest_id_per_group(apply_stage):
    rows = [
        (2, generate_text(1, 200)),
        (1, replace_random_words(generate_text(1, 200), 0, 2)),
        (3, generate_text(2, 200)),
        (4, None),
    ]
    result = apply_stage(corpus_pipeline.drop_near_copies, rows)
    assert sorted(row[0] for row in result) == [1, 3, 4]


def test_mix_sources_upsamples_and_downsamples_documents(apply_stage):
    rows = [(n, "two words", "abc"[n % 3]) for n in range(36)]
    mixed = apply_stage(corpus_pipeline.mix_sources, [*rows, (None, None, None)])
    assert Counter(row[2] for row in mixed) == {"a": 24, "b": 20, "c": 10} and {
        *mixed
    } <= {*rows}


@pytest.mark.parametrize(
    ("stage", "copies"),
    [
        (corpus_pipeline.filter_quality, {0, 2}),
        (corpus_pipeline.drop_repeated_lines, {2}),
        (corpus_pipeline.drop_near_copies, {1}),
        (corpus_pipeline.mix_sources, {3}),
    ],
)
def test_stage_handles_duplicated_long_text_without_truncation(
    spark, sample_dir, stage, copies
):
    row = (1, generate_text(1, 200_000), "a")
    result = stage(spark, documents(spark, [row, row]), sample_dir).collect()
    assert {*result} <= {row} and len(result) in copies


def test_encode_samples_each_copy_independently(spark, sample_dir):
    rows = [(1, generate_text(1, 200_000))] * 2 + [(None, None), (None, None), (2, "")]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "copies", *ENCODED_COLUMNS
    )
    encoded_df = corpus_pipeline.encode(spark, docs, sample_dir)
    vocabulary = PieceVocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL_FILE))
    decoded = decode_pieces(encoded_df, vocabulary).collect()
    expected = [(*row, copy, "extra") for row, copy in zip(rows, [0, 1, 0, 1, 0])]
    assert to_multiset(
        (row.doc_id, row.text, row.copy, row.copies) for row in decoded
    ) == to_multiset(expected)
    first, second = (row for row in decoded if row.doc_id == 1)
    assert first.piece_ids != second.piece_ids and first.n_pieces == len(
        first.piece_ids
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        queries.tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.mark.parametrize("size", [0, 60])
def test_pipeline_encodes_corpus_to_piece_ids(spark, sample_dir, tmp_path, size):
    for table in ("documents", "labels"):
        subset_df = queries.read_table(spark, sample_dir, table).filter(
            f"doc_id < {size}"
        )
        subset_df.write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", *ENCODED_COLUMNS]

    vocabulary = PieceVocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL_FILE))
    rows = decode_pieces(result, vocabulary).collect()
    original_texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert (
        0.8 * size
        <= len(rows)
        == len({(row.doc_id, row.copy) for row in rows})
        <= 2 * size
    )
    for row in rows:
        assert len(row.text) == row.n_chars
        assert {*row.text.split("\n")} <= {*original_texts[row.doc_id].split("\n")}
