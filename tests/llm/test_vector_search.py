import math

import numpy as np
import pytest

from tests.llm.support import embeddings, read_rows, with_conflicting_columns
from trailsift.llm import queries
from trailsift.llm.exact_search import (
    exact_top_k,
    quantize,
    segment_statistics,
    prune_candidates,
)
from trailsift.llm.multi_index import (
    MultiIndex,
    cells_by_distance,
    nearest_cells,
    nearest_neighbours,
)
from trailsift.llm.vectors import filter_valid_vectors
from trailsift.stores.scratch import materialize

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, []),
    (902, [None, 1.0]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_random_vectors(count, dimension):
    """Generate random vectors, a third of which are duplicates of the first."""
    matrix = np.random.default_rng(1).normal(size=(count, dimension))
    matrix[::3] = matrix[0]
    return list(enumerate(matrix.tolist()))


def brute_force_top_k(rows, score_fn, k, every):
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    for query_id, query in vectors.items():
        if query_id % every == 0:
            candidate_ids = [
                i for i, v in vectors.items() if i != query_id and len(v) == len(query)
            ]
            top_k = sorted((-score_fn(query, vectors[i]), i) for i in candidate_ids)[:k]
            yield from (
                (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
            )


def cosine(a, b):
    return (a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum())


def materialize_vectors(spark, rows):
    return materialize(
        filter_valid_vectors(with_conflicting_columns(embeddings(spark, rows))),
        "vectors",
    )


@pytest.mark.parametrize("dimension", [1, 7, 64, 130])
def test_segment_statistics_upper_bound_inner_products(dimension):
    matrix = np.random.default_rng(2).integers(-256, 256, (60, dimension))
    for level in segment_statistics(matrix):
        assert (level @ level.T >= matrix @ matrix.T).all()


def test_pruning_drops_most_smooth_vectors_and_keeps_top_k():
    matrix = np.random.default_rng(3).normal(size=(500, 64)).cumsum(axis=1)
    scores = matrix[:20] @ matrix.T
    thresholds = np.sort(scores)[:, -5]
    candidates = {
        *zip(
            *prune_candidates(
                segment_statistics(matrix[:20]), segment_statistics(matrix), thresholds
            )
        )
    }
    assert {*zip(*np.nonzero(scores >= thresholds[:, None]))} <= candidates and len(
        candidates
    ) < scores.size / 20


def test_exact_search_matches_brute_force_across_blocks(spark):
    rows = [
        *make_random_vectors(400, 10),
        (1000, [0.5, -0.001]),
        (1001, [0.0, 0.0]),
        (1010, [3.0]),
    ]
    vectors = quantize(
        materialize_vectors(spark, [*rows, *rows[:5], *INVALID_VECTOR_ROWS]), 256
    )
    result_df = exact_top_k(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, 16, 150, whole=True
    )
    quantized_rows = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows]
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(quantized_rows, np.dot, 5, every=10)
    )


def test_exact_search_includes_finite_vectors_of_any_magnitude(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e7, 0.0]), (2, [0.0, 9e6]), (3, [-1e30, -1e30])]
    rows += [
        (4, [2.0**80, 2.0**80, 1.0]),
        (5, [2.0**70, -(2.0**70), 2.0**45 + 2.0**-7]),
    ]
    vectors = quantize(materialize_vectors(spark, rows), 256)

    def collect_top_k(k):
        result_df = exact_top_k(
            vectors.filter("vec_id % 2 = 0"), vectors, k, whole=True
        )
        return sorted(result_df.collect())

    assert collect_top_k(1) == [
        (0, 1, 1, 655_360_000_000),
        (2, 1, 0, 0),
        (4, 1, 5, 2**61 + 2**9),
    ]
    with pytest.raises(Exception, match="overflows a long"):
        collect_top_k(3)


def test_cells_by_distance_yields_each_cell_once_in_ascending_order():
    first_dists = np.array([3.0, 1.0, 1.0, 7.0])
    second_dists = np.array([2.0, 0.5, 9.0])
    cells = list(cells_by_distance(first_dists, second_dists))
    cell_dists = np.add.outer(first_dists, second_dists).ravel()
    assert sorted(cells) == list(range(12)) and cell_dists[cells].tolist() == sorted(
        cell_dists
    )


@pytest.mark.parametrize("shape", [(1, 1), (5, 9), (70, 45)])
@pytest.mark.parametrize(
    ("depth", "least"), [(1, 1), (1, 60), (30, 6), (900, 6), (1, 10**6)]
)
def test_nearest_cells_matches_brute_force(shape, depth, least):
    rng = np.random.default_rng(4)
    (first_dists, second_dists), cell_sizes = (
        map(rng.random, shape),
        rng.poisson(1, shape).ravel(),
    )
    cell_dists = np.add.outer(first_dists, second_dists).ravel()
    order = np.argsort(cell_dists)
    preceding_counts = cell_sizes[order].cumsum() - cell_sizes[order]
    expected = order[(np.arange(len(order)) < depth) | (preceding_counts < least)]
    cells, max_dist = nearest_cells(first_dists, second_dists, cell_sizes, depth, least)
    assert sorted(cells) == sorted(expected) and max_dist == cell_dists[expected].max()


def test_searching_all_cells_is_exact_when_skewed_cell_is_split(spark):
    rows = make_random_vectors(600, 9)
    vectors = materialize_vectors(spark, rows)
    index = MultiIndex.build(vectors, sample_rows=100)
    assert index.cell_sizes.sum() == 600 and index.cell_sizes.max() >= 200
    queries_df = vectors.filter("vec_id % 10 = 0")
    actual = sorted(
        index.search(queries_df, 5, len(index.cell_sizes), 25, 64).collect()
    )
    expected = sorted(brute_force_top_k(rows, cosine, 5, every=10))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 3.0]),
        (10, [5.0]),
        (11, [-1.0]),
    ]
    vectors = materialize_vectors(
        spark, [*rows, rows[1], *INVALID_VECTOR_ROWS, (20, [0.0, 0.0])]
    )
    result_df = nearest_neighbours(vectors.filter("vec_id % 10 = 0"), vectors, 5)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
        (10, 1, 11, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors = materialize_vectors(spark, [])
    assert exact_top_k(vectors, vectors, 5).collect() == []
    assert nearest_neighbours(vectors, vectors, 5).collect() == []


def test_recall_on_sample_corpus(spark, large_dir):
    rows = read_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = {
        (row[0], row[2]) for row in brute_force_top_k(rows, cosine, 5, every=50)
    }
    actual = {
        (row[0], row[2])
        for row in queries.cosine_neighbours(spark, large_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )
