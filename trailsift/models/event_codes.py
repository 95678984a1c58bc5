"""A language-independent naive Bayes classifier that predicts the event code from the message.

The model consists of two tables that are joined to the terms of each distinct message, so neither
the number of codes nor the vocabulary size is limited by the memory of a single machine.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from trailsift.functions.text import extract_distinct_words, mask_numbers
from trailsift.functions.times import timestamp_literal
from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import broadcast_if_small, join_lookup
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores.parts import PartStore
from trailsift.stores.scratch import materialize

_SMOOTHING = 0.01


class EventCodeModel(NamedTuple):
    """Log probabilities per ``code`` and per observed (``term``, ``code``) pair.

    ``codes`` holds each code's log ``prior`` and the log likelihood of an ``unseen`` term.
    ``gains`` holds each observed term's log-likelihood ``gain`` over an unseen term.
    """

    codes: DataFrame
    gains: DataFrame


def _extract_terms(masked_message: str) -> Column:
    """Explode a message into its words, plus extra terms for the first line, which names the event."""
    text = lower(masked_message)
    first_line = regexp_extract(text, r"\p{L}.*", 0)
    first_line_words = transform(
        extract_distinct_words(first_line), lambda word: concat(lit("^"), word)
    )
    first_line_term = array(concat(lit("="), first_line))
    return explode(
        concat(extract_distinct_words(text), first_line_words, first_line_term)
    ).alias("term")


def train(training_df: DataFrame) -> EventCodeModel | None:
    """Fit a model on distinct documents with ``message`` and ``event_id``; return None if empty."""
    texts = (
        training_df.groupBy(mask_numbers("message"), "event_id")
        .count()
        .toDF("text", "code", "n")
    )
    counts = texts.select("code", "n", _extract_terms("text")).groupBy("term", "code")
    counts = materialize(counts.agg(F.sum("n").alias("n")), "term-counts")
    if not (vocab_size := counts.select("term").distinct().count()):
        return None
    # Every document has exactly one "=" term (its whole first line), so these sum to a document count.
    codes = counts.groupBy("code").agg(
        log(F.sum(when(col("term").startswith("="), col("n")))).alias("prior"),
        log(_SMOOTHING / (F.sum("n") + _SMOOTHING * vocab_size)).alias("unseen"),
    )
    return EventCodeModel(
        codes, counts.withColumn("gain", log1p(col("n") / _SMOOTHING)).drop("n")
    )


def predict(model: EventCodeModel, documents: DataFrame) -> DataFrame:
    """Add ``predicted_id`` to documents that have a ``message``.

    The prediction is the most likely code among those observed with any of the message's terms,
    falling back to the most frequent code. Ties are broken in favour of the higher code.
    """
    masked_message = mask_numbers("message")
    # Texts are small to read but expensive to join, so AQE must not coalesce these partitions.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    texts = (
        documents.select(masked_message.alias("text"))
        .distinct()
        .repartition(num_partitions)
    )
    terms = materialize(
        texts.select(xxhash64("text").alias("_text"), _extract_terms("text")), "terms"
    )
    matched = join_lookup(terms, broadcast_if_small(model.gains), ["term"])
    total_gains = matched.groupBy("_text", "code").sum("gain")
    term_counts = terms.groupBy("_text").count()
    candidates = join_lookup(total_gains, model.codes, ["code"]).join(
        term_counts, "_text"
    )
    score = col("prior") + col("count") * col("unseen") + col("sum(gain)")
    best_codes = candidates.groupBy("_text").agg(
        F.max(struct(F.round(score, 6), "code")).alias("_best")
    )
    fallback_code = model.codes.agg(F.max(struct("prior", "code"))["code"]).scalar()
    classified = join_lookup(
        documents.withColumn("_text", xxhash64(masked_message)),
        best_codes,
        ["_text"],
        "left",
    )
    predicted_id = coalesce("_best.code", fallback_code).alias("predicted_id")
    return classified.select(*documents.columns, predicted_id)


def _model_versions(spark: SparkSession, output_dir: str) -> PartStore:
    return PartStore(spark, f"{output_dir}/model", "version")


def load_model(spark: SparkSession, output_dir: str) -> EventCodeModel:
    """Load the latest model saved by ``classify_events``, to run ``predict`` on new documents."""
    versions = _model_versions(spark, output_dir)
    path = versions.path_of(versions.next_number() - 1)
    return EventCodeModel(
        *(spark.read.parquet(f"{path}/{name}") for name in EventCodeModel._fields)
    )


def classify_events(events: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Train on the labelled documents before ``cutoff`` and predict codes for the rest.

    The model is saved as the next version under ``model``.
    """
    spark = events.sparkSession
    documents = filter_not_null(events, "message")
    is_training = isnotnull("event_id") & (
        col("ts") < timestamp_literal(cutoff)
    ).eqNullSafe(True)
    columns = [*ARRIVAL_ORDER, "event_id", "message"]
    inference_df = documents.filter(~is_training).select(*columns)
    model = train(documents.filter(is_training).select(*columns).distinct())
    if model is None:
        return inference_df.limit(0).select(
            *ARRIVAL_ORDER, "event_id", col("event_id").alias("predicted_id")
        )
    versions = _model_versions(spark, output_dir)
    with versions.publishing(versions.next_number(), base=True) as path:
        for name, table in model._asdict().items():
            table.write.parquet(f"{path}/{name}")
    return (
        predict(load_model(spark, output_dir), inference_df).drop("message").distinct()
    )
