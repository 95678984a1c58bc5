"""From raw documents to sampled token ids: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``docs``, including
any extra ones. Empty input yields empty output. Null and blank texts get no special handling and
are dropped by the mixing stage, as they contribute no words. Texts are never truncated, ties are
broken by the smaller ``doc_id``, and near-deduplication reduces duplicate rows to one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length

from trailsift.llm.line_dedup import dedup_lines
from trailsift.llm.mixing import number_copies, plan_mix, explode_copies
from trailsift.llm.near_duplicates import drop_near_duplicates
from trailsift.llm.pieces import PieceVocabulary, encode_pieces
from trailsift.llm.queries import (
    MIX_PARAMS,
    PIECE_MODEL_FILE,
    train_quality_model,
    read_table,
    tokenizer_file,
)
from trailsift.llm.shingles import SimilarityConfig
from trailsift.llm.texts import WORD_PATTERN, apply_preserving_columns
from trailsift.session import build_session
from trailsift.stores.scratch import release, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop all rows of rejected documents."""
    model = train_quality_model(spark, docs, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: model.score(df).filter("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that lose all their words as a result.

    Duplicate rows count as one document and are all kept. ``n_chars`` is recomputed if present.
    """
    should_keep = (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    deduped_df = apply_preserving_columns(
        docs, lambda df: dedup_lines(df).filter(should_keep)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting zero, one or two rows for each."""
    return apply_preserving_columns(
        docs, lambda df: explode_copies(plan_mix(df, **MIX_PARAMS))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled ``piece_ids``, verified to decode back to the original.

    Duplicate rows are numbered by ``copy`` and segmented independently. ``piece_ids``, ``copy``
    and ``n_pieces`` overwrite any existing columns with the same names.
    """
    vocabulary = PieceVocabulary.load(tokenizer_file(PIECE_MODEL_FILE))
    encoded_df = encode_pieces(number_copies(docs), vocabulary, key=("doc_id", "copy"))
    return encoded_df.withColumn("n_pieces", array_size("piece_ids")).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output for the next to read.

    A stage's scratch tables and input are released as soon as its output is materialized.
    """
    docs = source_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark) as materialize:
            output_df = materialize(stage(spark, docs, sf_dir), name)
        if docs is not source_df:
            release(docs)
        docs = output_df
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
