"""Quality classifier using kernel ridge regression on text statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces
to a fixed-size linear system aggregated across partitions. All labelled documents are used.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    floor,
    stddev_pop,
)

from trailsift.llm.sums import tree_sum
from trailsift.llm.text_statistics import STATISTICS, compute_text_statistics
from trailsift.llm.texts import TextBuffer, limit_arrow_batches, text_bytes
from trailsift.operators.joins import fits_broadcast
from trailsift.stores.scratch import materialize, release

_CALIBRATION_STEP = 0.002
_TREE_REDUCE_FAN_IN = 8
_BATCH_ROWS = 2_048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least 0.5, else 0) to ``docs``.

        The score depends only on the full ``text``. Null text is treated as empty. Existing
        columns with these two names are replaced; all others pass through.
        """

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            statistics = compute_text_statistics(TextBuffer.of(texts))
            chunks = np.array_split(statistics, len(statistics) // _BATCH_ROWS + 1)
            ridge_scores = np.concatenate(
                [self.features(chunk) @ self.weights for chunk in chunks]
            )
            # Round away batch-dependent floating-point differences in the matrix product.
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(6)
            )

        limit_arrow_batches(docs.sparkSession)
        scored = docs.withColumn("score", predict_probability(text_bytes()))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (row count, score sum, label sum) bins sorted by score.

    Returns the mean score and mean label of each pool. Both are non-decreasing.
    """
    pools = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _join_statistics_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join text statistics to labels without shuffling the text.

    If the labelled ids are small enough to broadcast, a semi join filters the documents first.
    Otherwise, statistics are computed for all documents before the join.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        flat = compute_text_statistics(TextBuffer.of(texts)).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, len(STATISTICS)), flat
        )

    valid_labels = labels.filter(col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    if fits_broadcast(ids := valid_labels.select("doc_id")):
        docs = docs.join(broadcast(ids), "doc_id", "left_semi")
    doc_stats = docs.select(
        "doc_id", compute_statistics(text_bytes()).alias("statistics")
    )
    return (
        doc_stats.distinct().join(mean_labels, "doc_id").select("statistics", "label")
    )


def _iter_training_batches(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=_BATCH_ROWS):
            statistics = (
                chunk["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
            yield features(statistics), chunk["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Compute the matrix ``[Z'Z | Z'y]`` by tree-reducing per-partition sums."""

    def compute_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for z, y in _iter_training_batches(batches, features):
            yield np.column_stack([z.T @ z, z.T @ (y - prior)])

    return tree_sum(examples, compute_terms, _TREE_REDUCE_FAN_IN).reshape(
        len(features.phases), -1
    )


def leave_one_out_scores(
    z: np.ndarray, y: np.ndarray, inverse: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each example's leave-one-out ridge score in closed form."""
    leverage = ((z @ inverse) * z).sum(axis=1)
    return (z @ weights - leverage * y) / (1 - leverage)


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve on leave-one-out scores.

    These scores have a closed form, so no holdout set is needed. They are aggregated into
    fixed-width bins, so the driver collects at most about 2,000 rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for z, y in _iter_training_batches(batches, features):
            ridge_scores = leave_one_out_scores(z, y - prior, inverse, weights)
            yield pa.record_batch({"ridge": ridge_scores.clip(-2, 2), "label": y})

    scores = examples.mapInArrow(score_batches, "ridge double, label double")
    bins = scores.groupBy(floor(col("ridge") / _CALIBRATION_STEP))
    totals = bins.agg(count("*"), F.sum("ridge"), F.sum("label")).collect()
    return fit_isotonic_curve(row[1:] for row in sorted(totals))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 512,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    ``bandwidth`` is in standard deviations of each statistic. Labels other than 0 and 1 and rows
    with a null id are ignored. Duplicate rows count once, and conflicting labels are averaged.
    If no document is labelled, every text scores 0.5, so none is rejected.
    """
    limit_arrow_batches(docs.sparkSession)
    examples = materialize(_join_statistics_with_labels(docs, labels), "examples")
    stddev_exprs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    prior, *stddevs = examples.agg(avg("label"), *stddev_exprs).first()
    # Floor the scale so a near-constant training statistic does not turn other texts into outliers.
    stddevs = np.array([max(stddev or 0.0, 0.05) for stddev in stddevs])
    features = FourierFeatures.draw(bandwidth * stddevs, feature_count, seed)
    if prior is None:
        return QualityModel(
            features, np.zeros(feature_count), np.zeros(1), np.full(1, 0.5)
        )

    equations = _normal_equations(examples, features, prior)
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    curve = _calibrate(examples, features, prior, inverse, weights)
    release(examples)
    return QualityModel(features, weights, *curve)
