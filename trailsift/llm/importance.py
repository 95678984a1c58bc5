"""Select documents that resemble a target dataset by importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a distribution over hashed n-gram buckets. A
document's log weight is the sum of its n-grams' bucket log ratios. Taking the top weights after
adding Gumbel noise samples without replacement in proportion to the weights. Logarithms are stored
as fixed-point integers (thousandths), so sums are order-independent and reruns are deterministic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from trailsift.llm.arrays import reduce_ranges
from trailsift.llm.hashed_ngrams import GROUP_BYTES, HeadVocabulary, fit_head_vocabulary
from trailsift.llm.texts import (
    TextBuffer,
    limit_arrow_batches,
    rebatch_by_size,
    text_bytes,
)
from trailsift.operators.ordered import with_global_row_number
from trailsift.stores.scratch import materialize

_FIXED_POINT_SCALE = 1000
_METRIC_COLUMNS = ("n_words", "n_features", "weight")


def _hash_batches(
    batches: Iterable[pa.RecordBatch], vocab: HeadVocabulary, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in rebatch_by_size(batches, GROUP_BYTES):
        yield vocab.hash_ngrams(TextBuffer.of(batch["text"]), max_n)


def count_ngrams_per_bucket(
    docs: DataFrame, vocab: Broadcast[HeadVocabulary], max_n: int
) -> np.ndarray:
    """Count the n-grams in each bucket. Each task emits at most one row per bucket."""
    buckets = vocab.value.buckets

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for bucket_ids, _ in _hash_batches(batches, vocab.value, max_n):
            counts += np.bincount(bucket_ids.ravel(), minlength=buckets)[:buckets]
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_df = docs.select(text_bytes()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    nonempty_buckets, counts = (
        partial_df.groupBy("bucket").sum("count").toArrow().columns
    )
    totals = np.zeros(buckets, np.int64)
    totals[nonempty_buckets.to_numpy()] = counts.to_numpy()
    return totals


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (``gains``) of target probability to corpus probability."""

    head: Broadcast[HeadVocabulary]
    longest: int
    gains: np.ndarray

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios.

        All three are 0 for null or empty text, and long texts are not truncated. Existing columns
        with these names are overwritten; other columns pass through.
        """
        vocab = self.head
        max_n = self.longest
        log_ratios = np.append(self.gains, 0)

        @arrow_udf(", ".join(f"{name} long" for name in _METRIC_COLUMNS))
        def compute_metrics(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch([texts], ["text"]) for texts in text_arrays)
            for bucket_ids, offsets in _hash_batches(batches, vocab.value, max_n):
                n_words = np.diff(offsets)
                n_features = sum(
                    np.maximum(n_words - context_len, 0) for context_len in range(max_n)
                )
                weights = reduce_ranges(
                    np.add, log_ratios.take(bucket_ids).sum(axis=0), offsets
                )
                yield pa.StructArray.from_arrays(
                    [n_words, n_features, weights], _METRIC_COLUMNS
                )

        limit_arrow_batches(docs.sparkSession)
        metrics_df = docs.withColumn("weight", compute_metrics(text_bytes()))
        return metrics_df.withColumns(
            {name: col("weight")[name] for name in _METRIC_COLUMNS}
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 3
) -> ImportanceModel:
    """Fit log ratios over n-grams of up to ``longest`` words in the ``text`` of both DataFrames.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    n-gram's bucket is the CRC-32 of its space-joined words, modulo ``buckets``. All rows are
    counted, including duplicates. Counts use add-one smoothing, so an empty DataFrame gives a
    uniform distribution.
    """
    if buckets < 1 or longest < 1:
        raise ValueError("buckets and longest must be positive")
    vocab = docs.sparkSession.sparkContext.broadcast(fit_head_vocabulary(docs, buckets))
    corpus_counts, target_counts = (
        count_ngrams_per_bucket(df, vocab, longest) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        vocab, longest, np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)
    )


def _gumbel_noise(seed: int) -> Column:
    key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    uniform = (
        conv(substring(sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2.0**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))


def rank_gumbel_top_k(
    weighted_df: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) to every row and ``rank`` to the sampled rows.

    Among rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    sampled; all other rows get a null rank. The noise depends only on ``seed`` and ``doc_id``.
    Ties are broken by the smaller id with nulls last, and duplicate rows get consecutive ranks.
    Empty input yields no rows. Existing ``score`` and ``rank`` columns are overwritten. Other
    columns pass through and are materialized, so drop the text first if it is not needed.
    """
    scored_df = weighted_df.drop("rank").withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    indexed_df = scored_df.select(struct("*"), monotonically_increasing_id()).toDF(
        "row", "row_no"
    )
    rows_df = materialize(indexed_df, "weighted")
    sort_keys_df = rows_df.filter(col("row.n_words") >= min_words).selectExpr(
        "-row.score AS deficit",
        "row.doc_id IS NULL AS lacks_id",
        "row.doc_id",
        "row_no",
    )
    sample_size = sort_keys_df.count() * percent // 100
    sampled_df = with_global_row_number(sort_keys_df, sort_keys_df.columns).filter(
        col("position") <= sample_size
    )
    return rows_df.join(sampled_df, "row_no", "left").select(
        "row.*", col("position").alias("rank")
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42
) -> DataFrame:
    """Sample rows of ``docs`` by similarity to ``target`` and return them with their ranks."""
    ranked_df = rank_gumbel_top_k(
        fit_importance(docs, target).weigh(docs), percent, seed=seed
    )
    return ranked_df.filter(col("rank").isNotNull())
