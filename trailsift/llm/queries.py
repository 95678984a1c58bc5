"""Queries that run each operator on a full corpus table with production parameters.

A corpus directory holds ``documents``, ``embeddings``, ``labels`` and ``benchmark`` as Parquet.
Where SQL can express a result, or its exact-valued columns, the DuckDB SQL follows the query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, sha2, size

from trailsift.llm.byte_pairs import BytePairVocabulary
from trailsift.llm.exact_search import exact_top_k, quantize
from trailsift.llm.importance import fit_importance, rank_gumbel_top_k
from trailsift.llm.language_model import score_documents
from trailsift.llm.line_dedup import dedup_lines
from trailsift.llm.mixing import plan_mix
from trailsift.llm.multi_index import nearest_neighbours
from trailsift.llm.near_duplicates import near_duplicate_components
from trailsift.llm.pieces import PieceVocabulary, encode_pieces
from trailsift.llm.quality import QualityModel, fit_quality_model
from trailsift.llm.repeats import remove_repeats
from trailsift.llm.shingles import SimilarityConfig
from trailsift.llm.toxicity import fit_toxicity_model
from trailsift.llm.training_shards import read_sequences, write_training_shards
from trailsift.llm.vectors import filter_valid_vectors
from trailsift.stores.scratch import materialize, scratch_path

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
MIX_PARAMS = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_STRIDE == 0)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k inner products for every 50th vector, quantized in steps of 1/256."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    vectors = materialize(quantize(vectors, 256), "vectors")
    return exact_top_k(
        _select_query_vectors(vectors), vectors, NUM_NEIGHBOURS, whole=True
    )


LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours of every 50th vector with an inverted multi-index."""
    vectors = materialize(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings")), "vectors"
    )
    return nearest_neighbours(_select_query_vectors(vectors), vectors, NUM_NEIGHBOURS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity with a model fit on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=is_in_fold(2, 7)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, with a digest of what remains."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on 2/3 of the labelled documents, holding out the rest."""
    is_train = ~is_in_fold(1, 3)
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(is_train)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's calibrated probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_components(docs, SimilarityConfig(words=3, percent=85))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c) AS shingle
    FROM (SELECT doc_id, generate_subscripts(w, 1) AS place,
                 unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c FROM words)
    WHERE c IS NOT NULL OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_PARAMS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary shards, then read back each sequence's position and hash."""
    vocabulary = BytePairVocabulary.load(
        tokenizer_file(BYTE_PAIR_RANKS_FILE, tokenizer_dir)
    )
    shard_dir = scratch_path(spark, "shards")
    write_training_shards(
        read_table(spark, data_dir, "documents"), vocabulary, shard_dir
    )
    sequences = read_sequences(spark, shard_dir)
    return sequences.withColumn("tokens_sha256", sha2("tokens", 256)).drop("tokens")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and verify that it decodes to the original text."""
    vocabulary = PieceVocabulary.load(tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id", array_size("piece_ids").alias("n_pieces"), "piece_ids"
    )


def importance_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark and rank a 5% sample."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    ranked = rank_gumbel_top_k(
        model.weigh(docs).drop("text"), percent=5, min_words=20, seed=42
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2/3 of the labels; return each document's toxicity score and offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = model.score(docs, threshold=0.7)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )
