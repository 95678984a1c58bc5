import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from trailsift.llm import queries
from trailsift.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    leave_one_out_scores,
)
from trailsift.llm.text_statistics import STATISTICS, compute_text_statistics
from trailsift.llm.texts import TextBuffer

LABELS_SCHEMA = "doc_id long, quality int"

# Every third text is a synthetic low-quality example.
TEXTS = [
    (
        generate_text(n, 80 + n)
        if n % 3
        else generate_text(n, 80 + n).upper().replace(" ", "!! ")
    )
    for n in range(60)
]


def test_computes_statistics_for_short_text():
    empty_stats, stats = compute_text_statistics(
        TextBuffer.of(pa.array(["", "Go go GO\n7 # go!"]))
    )
    assert not empty_stats.any()
    byte_ratios = np.array([3, 1, 0, 1, 1]) / 16
    word_ratios = np.array([4, 5, 2, 2]) / 6
    expected = [*np.log([6, 16 / 6, 3]), *byte_ratios, *word_ratios]
    assert dict(zip(STATISTICS, stats)) == pytest.approx(
        dict(zip(STATISTICS, expected))
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, values = fit_isotonic_curve([(1, 0, 0), (1, 1, 1), (3, 6, 0), (2, 6, 2)])
    assert knots.tolist() == [0, 1.75, 3] and values.tolist() == [0, 0.25, 1]


def test_leave_one_out_scores_match_explicit_refits():
    rng = np.random.default_rng(0)
    z = rng.normal(size=(25, 10))
    y = rng.normal(size=25)

    def fit_ridge(features, labels):
        inverse = np.linalg.inv(features.T @ features + 0.1 * np.eye(10))
        return inverse, inverse @ features.T @ labels

    expected = [
        z[n] @ fit_ridge(np.delete(z, n, axis=0), np.delete(y, n))[1] for n in range(25)
    ]
    assert leave_one_out_scores(z, y, *fit_ridge(z, y)) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_solution_and_scores_edge_cases(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    rows = [
        *enumerate([*TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (1, TEXTS[1]),
        (None, TEXTS[2]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    noisy_labels_df = spark.createDataFrame(
        [*labels, labels[0], (5, None), (None, 0), (999, 1)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs, noisy_labels_df, feature_count=64, penalty=0.1)

    z = model.features(compute_text_statistics(TextBuffer.of(pa.array(TEXTS))))
    y = np.array(labels)[:, 1]
    assert (z.T @ z + 0.1 * np.eye(64)) @ model.weights == pytest.approx(
        z.T @ (y - y.mean())
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and {row["odd.name"] for row in scored} == {"extra"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {t or "" for _, t in rows}
    )
    assert {*labels} <= {(row.doc_id, row.predicted) for row in scored}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_too_few_labels_give_a_constant_score(spark, labels, score):
    docs = documents(spark, enumerate(TEXTS[:4]))
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {row.score for row in model.score(docs).collect()} == {score}
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    is_held_out = queries.is_in_fold(1, 3)
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, str(tmp_path)).filter("held_out").collect()
    squared_errors = [
        (row.score - true_labels[row.doc_id]) ** 2
        for row in scores
        if row.doc_id in true_labels
    ]
    assert len(squared_errors) > 100 and np.mean(squared_errors) < 0.02
