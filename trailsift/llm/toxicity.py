"""A multiple-instance toxicity classifier that learns from document labels and flags sentences.

A document is a bag of sentences, and is toxic if any of them is. A sentence is scored by its cues:
the word and prefix features that are significantly overrepresented in toxic documents. Feature
counts and gradients are aggregated over all labelled documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    zeroifnull,
)

from trailsift.llm.arrays import lengths_to_offsets, range_indices, find_run_starts
from trailsift.llm.noisy_or import InstanceBags, chance, minimize_rprop
from trailsift.llm.sentences import Sentences, features_by_segment, hash_word_features
from trailsift.llm.sums import tree_sum
from trailsift.llm.texts import TextBuffer, limit_arrow_batches, rebatch_by_size
from trailsift.operators.joins import broadcast_if_small
from trailsift.stores.scratch import materialize, release

_GROUP_BYTES = 2 << 20
_FAN_IN = 64

# Critical value of the likelihood-ratio statistic (G-test) at p = 0.01.
_MIN_EVIDENCE = 6.63

# Initial values: a sentence without cues is almost never toxic, and the leak probability is ~2%.
_FIRST_BIAS, _FIRST_LEAK = -9.0, -4.0

_BAG_SCHEMA = "label double, size int, sentences array<int>, cues array<int>"
_SPAN_FIELDS = ("start", "end", "score", "sentence")
_PREDICTION_SCHEMA = "score double, offending array<struct<start: long, end: long, score: double, sentence: string>>"


def _valid_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit("")).cast("binary").alias("text")


def _build_bags(sentences: Sentences, cues: np.ndarray) -> InstanceBags:
    word_ids, features = hash_word_features(sentences.words)
    cue_ids = pc.index_in(features, value_set=pa.array(cues)).fill_null(-1).to_numpy()
    matches = word_ids[cue_ids >= 0], cue_ids[cue_ids >= 0]
    return InstanceBags(
        np.diff(sentences.offsets),
        *features_by_segment(sentences.words, sentences.bounds, *matches),
    )


def _extract_sentence_spans(
    texts: TextBuffer, sentences: Sentences, scores: np.ndarray, selected: np.ndarray
) -> pa.Array:
    """Return a list of the selected sentences for each text, with their character offsets."""
    starts, ends = sentences.spans(selected)
    offsets = selected.searchsorted(sentences.offsets)
    text_starts = texts.offsets[:-1].repeat(np.diff(offsets))
    continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
    base, start, end = (
        pos - continuation_bytes.searchsorted(pos)
        for pos in (text_starts, starts, ends)
    )
    snippets = TextBuffer(
        texts.data[range_indices(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    fields = [
        start - base,
        end - base,
        scores[selected],
        snippets.to_arrow().cast(pa.string()),
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model, consisting of the cue feature hashes and the fitted parameters."""

    cues: np.ndarray
    parameters: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = 0.7, span_ratio: float = 0.5
    ) -> DataFrame:
        """Add ``score``, ``predicted`` and ``offending`` columns to every row.

        ``score`` is the probability that ``text`` is toxic, and ``predicted`` is 1 if it is at
        least ``threshold``. For those texts, ``offending`` lists, in order, the sentences that
        score at least ``span_ratio`` times the highest sentence score, each with its score, its
        text and its zero-based ``start`` and ``end`` character offsets. Duplicate sentences are
        all listed.

        A sentence ends at a line feed, or at whitespace after '.', '!' or '?'. A null or empty
        text has no sentences and scores the leak probability. Long texts are not truncated.
        Existing columns with the three output names are overwritten; all others pass through.
        """

        def predict_batch(texts: TextBuffer) -> pa.Array:
            sentences = Sentences.of(texts)
            bags = _build_bags(sentences, self.cues)
            scores, doc_scores = (
                chance(hazard).round(9) for hazard in bags.hazards(self.parameters)
            )
            candidates = np.unique(bags.instances)
            doc_idx = sentences.offsets.searchsorted(candidates, "right") - 1
            max_scores = np.zeros(len(doc_scores))
            np.maximum.at(max_scores, doc_idx, scores[candidates])
            selected = candidates[
                (doc_scores[doc_idx] >= threshold)
                & (scores[candidates] >= span_ratio * max_scores[doc_idx])
            ]
            fields = [
                doc_scores,
                _extract_sentence_spans(texts, sentences, scores, selected),
            ]
            return pa.StructArray.from_arrays(fields, ["score", "offending"])

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in rebatch_by_size(
                (pa.record_batch([c], ["text"]) for c in columns), _GROUP_BYTES
            ):
                yield predict_batch(TextBuffer.of(rows["text"]))

        limit_arrow_batches(docs.sparkSession)
        prediction = col("score")
        return docs.withColumn("score", predict_udf(_valid_text())).withColumns(
            {
                "score": prediction["score"],
                "predicted": (prediction["score"] >= threshold).cast("int"),
                "offending": prediction["offending"],
            }
        )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    mean_labels = (
        labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id").agg(avg("toxic"))
    )
    mean_labels = materialize(mean_labels.toDF("doc_id", "label"), "labels")
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(mean_labels), "doc_id"
    )
    return materialize(labelled.select(_valid_text(), "label"), "labelled")


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, overall and in toxic documents."""
    for rows in rebatch_by_size(batches, _GROUP_BYTES):
        words = Sentences.of(TextBuffer.of(rows["text"])).words
        word_ids, hashes = hash_word_features(words)
        features = pa.array(hashes).dictionary_encode()
        doc_idx, feature_ids = features_by_segment(
            words, words.offsets, word_ids, features.indices.to_numpy()
        )
        pairs = np.sort(doc_idx << 32 | feature_ids)
        doc_idx, feature_ids = np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
        toxic_counts = np.bincount(
            feature_ids, rows["label"].to_numpy()[doc_idx]
        ).astype(np.float64)
        yield pa.record_batch(
            {
                "cue": features.dictionary,
                "n": np.bincount(feature_ids),
                "toxic": toxic_counts,
            }
        )


def _select_features(
    labelled: DataFrame, n_docs: int, n_toxic: float, max_features: int
) -> pa.Table:
    """Return the top features (``cue``) by G-statistic (``evidence``), with log ``odds`` ratios."""
    counts = labelled.mapInArrow(_count_features, "cue long, n long, toxic double")
    counts = counts.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("n")
    toxic_freq = col("toxic")
    prior = n_toxic / n_docs
    cells = [
        (toxic_freq, doc_freq * prior),
        (doc_freq - toxic_freq, doc_freq * (1 - prior)),
        (n_toxic - toxic_freq, (n_docs - doc_freq) * prior),
        (n_docs - n_toxic - doc_freq + toxic_freq, (n_docs - doc_freq) * (1 - prior)),
    ]
    g_stat = 2 * sum(
        zeroifnull(observed * log(try_divide(observed, expected)))
        for observed, expected in cells
    )
    log_odds = log(
        (toxic_freq / prior + 1)
        / (try_divide(doc_freq - toxic_freq, lit(1 - prior)) + 1)
    )
    significant = counts.filter(
        (toxic_freq > doc_freq * prior) & (g_stat >= _MIN_EVIDENCE)
    )
    significant = significant.select(
        "cue", g_stat.alias("evidence"), log_odds.alias("odds")
    )
    top_features = significant.orderBy(desc("evidence"), "cue").limit(max_features)
    return materialize(top_features, "cues").toArrow().sort_by("cue")


def _materialize_bags(labelled: DataFrame, cues: np.ndarray) -> DataFrame:
    """Materialize each text as its label, sentence count and (sentence, cue) index pairs."""

    def encode_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_size(batches, _GROUP_BYTES):
            sentences = Sentences.of(TextBuffer.of(rows["text"]))
            bags = _build_bags(sentences, cues)
            offsets = bags.instances.searchsorted(sentences.offsets)
            positions = bags.instances - sentences.offsets[:-1].repeat(np.diff(offsets))
            yield pa.record_batch(
                {
                    "label": rows["label"].to_numpy(),
                    "size": bags.sizes.astype(np.int32),
                    "sentences": pa.ListArray.from_arrays(
                        offsets, positions.astype(np.int32)
                    ),
                    "cues": pa.ListArray.from_arrays(
                        offsets, bags.cues.astype(np.int32)
                    ),
                }
            )

    return materialize(
        labelled.mapInArrow(encode_bags, _BAG_SCHEMA).hint("rebalance"), "bags"
    )


def _compute_gradient(bags_df: DataFrame, parameters: np.ndarray) -> np.ndarray:
    def compute_batch_gradients(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            positions = batch["sentences"]
            bag_starts = lengths_to_offsets(sizes)[:-1].repeat(
                positions.value_lengths().to_numpy()
            )
            cues = batch["cues"].flatten().to_numpy()
            bags = InstanceBags(
                sizes, bag_starts + positions.flatten().to_numpy(), cues
            )
            yield bags.gradient(parameters, batch["label"].to_numpy())

    return tree_sum(bags_df, compute_batch_gradients, _FAN_IN)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 4_096,
    penalty: float = 1.0,
    passes: int = 25,
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` from ``docs.text``, joined on ``doc_id``.

    ``max_features`` caps the model size. ``penalty`` is the regularization strength for a feature
    at the significance threshold, and prevents overfitting to noisy labels. It decays steeply as
    the feature's G-statistic grows.

    Labels other than 0 and 1, and rows with a null id, are ignored. Conflicting labels are
    averaged, and documents are not deduplicated. Unless both classes are present, the model has
    no features and scores every text as the only class, or as 0 if there are no labels.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = _join_labels(docs, labels)
    n_docs, n_toxic = labelled.agg(count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_docs:
        release(labelled)
        leak = np.inf if n_toxic else -np.inf
        return ToxicityModel(np.zeros(0, np.int64), np.array([-np.inf, leak]))

    features = _select_features(labelled, n_docs, n_toxic, max_features)
    cues = features["cue"].to_numpy()
    bags = _materialize_bags(labelled, cues)
    release(labelled)
    initial_params = np.append(features["odds"].to_numpy(), [_FIRST_BIAS, _FIRST_LEAK])
    penalties = penalty * (_MIN_EVIDENCE / features["evidence"].to_numpy()) ** 4
    parameters = minimize_rprop(
        lambda x: _compute_gradient(bags, x), initial_params, penalties, passes
    )
    release(bags)
    is_active = parameters[:-2] > 0
    return ToxicityModel(
        cues[is_active], parameters[np.append(is_active, [True, True])]
    )
