"""Exact top-k search that prunes with segment statistics at several resolutions.

Split two vectors into the same segments. Given each segment's length n, means m and standard
deviations s,

    |q - x|^2  >=  sum of n * ((m_q - m_x)^2 + (s_q - s_x)^2),

and the bound tightens as segments shrink (Hwang, Han and Ahn, 2012). Since the inner product is
(|q|^2 + |x|^2 - |q - x|^2) / 2, it has the upper bound sum of n * (m_q m_x + s_q s_x).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailsift.llm.vectors import (
    top_k_indices,
    block_count,
    explode_blocks,
    to_ids_and_matrix,
    inner_products,
    assign_block,
    merge_top_k,
)

# Bounds are widened by this fraction of |q| |x| so that rounding never prunes a true neighbour.
_BOUND_TOLERANCE = 1e-9
_CANDIDATE_BATCH_ROWS = 512

# Double arithmetic on integers is exact below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_LONG = 2**63 - 1


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Replace each component x with ``floor(scale * x)``, a double that may exceed the long range."""

    def safe_floor(x: Column) -> Column:
        return when(F.abs(x) < _EXACT_DOUBLE_LIMIT, floor(x).cast("double")).otherwise(
            x
        )

    return vectors.withColumn(
        "embedding", transform("embedding", lambda x: safe_floor(x * scale))
    )


def _exact_integer_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute exact inner products of the given integer vector pairs, clamped to the long range."""
    bounds = (
        np.linalg.norm(left, axis=1)[left_rows]
        * np.linalg.norm(right, axis=1)[right_rows]
    )
    products = np.empty(len(bounds), np.int64)
    is_small = bounds < _EXACT_DOUBLE_LIMIT
    products[is_small] = inner_products(
        left, right, left_rows[is_small], right_rows[is_small]
    )
    for pair in np.flatnonzero(~is_small):
        exact = math.sumprod(
            map(int, left[left_rows[pair]]), map(int, right[right_rows[pair]])
        )
        products[pair] = min(max(exact, -_MAX_LONG), _MAX_LONG)
    return products


def segment_statistics(matrix: np.ndarray) -> list[np.ndarray]:
    """Return coarse-to-fine row summaries whose inner products upper-bound those of the rows."""
    matrix = matrix.astype(np.float64)
    dimension = matrix.shape[1]
    slack = np.linalg.norm(matrix, axis=1, keepdims=True) * _BOUND_TOLERANCE**0.5
    levels = []
    for width in sorted(
        {max(2, dimension // num_segments) for num_segments in (4, 16, 64)},
        reverse=True,
    ):
        starts = np.arange(0, dimension, width)
        lengths = np.diff(starts, append=dimension)
        means = np.add.reduceat(matrix, starts, axis=1) / lengths
        sum_squares = np.add.reduceat(
            (matrix - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(
            np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares), slack])
        )
    return levels


def prune_candidates(
    query_levels: list[np.ndarray],
    candidate_levels: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) pairs whose upper bound is never below the query's threshold."""
    queries = np.arange(len(thresholds))
    candidates = np.arange(len(candidate_levels[0]))
    active = np.ones((len(queries), len(candidates)), bool)
    for query_level, candidate_level in zip(query_levels, candidate_levels):
        active &= ~(
            query_level[queries] @ candidate_level[candidates].T
            < thresholds[queries, None]
        )
        rows = active.any(axis=1)
        columns = active.any(axis=0)
        queries = queries[rows]
        candidates = candidates[columns]
        active = active[rows][:, columns]
    rows, columns = np.nonzero(active)
    return queries[rows], candidates[columns]


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, whole: bool
) -> list[np.ndarray]:
    """Scan the candidates in batches, pruning against each query's k-th best score so far."""
    query_ids, query_matrix = to_ids_and_matrix(queries)
    query_levels = segment_statistics(query_matrix)
    thresholds = np.full(len(query_ids), -np.inf)
    top_k, score_fn = [np.zeros(0, np.int64)] * 3, (
        _exact_integer_products if whole else inner_products
    )
    start = 0
    while start < candidates.num_rows:
        ids, matrix = to_ids_and_matrix(
            candidates.slice(start, min(start + 4 * k, _CANDIDATE_BATCH_ROWS))
        )
        start += len(ids)
        rows, columns = prune_candidates(
            query_levels, segment_statistics(matrix), thresholds
        )
        scores = score_fn(query_matrix, matrix, rows, columns)
        is_eligible = (scores >= thresholds[rows]) & (query_ids[rows] != ids[columns])
        merged = [
            np.append(a, b[is_eligible])
            for a, b in zip(top_k, (rows, ids[columns], scores))
        ]
        top_indices = top_k_indices(*merged, k)
        top_k = [column[top_indices] for column in merged]
        counts = np.bincount(top_k[0], minlength=len(query_ids))
        thresholds[counts == k] = top_k[2][np.cumsum(counts)[counts == k] - 1]
    return [query_ids[top_k[0]], top_k[1], top_k[2]]


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 4_096,
    candidate_block_rows: int = 16_384,
    whole: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must come from ``filter_valid_vectors``, which handles nulls and duplicate ids.
    They are read twice, so they should be materialized. A query never matches its own id or a
    vector of a different dimension. Ties are broken by the smaller id, a query with fewer than
    ``k`` candidates returns all of them, and an empty input yields no rows. Other columns are
    ignored.

    Set ``whole`` after ``quantize`` to get exact long scores, however large the components. An
    error is then raised if a score in the result reaches either limit of the long range.

    Each task holds one block of queries and one block of candidates; nothing is broadcast.
    """
    num_query_blocks = block_count(queries.count(), query_block_rows)
    num_candidate_blocks = block_count(candidates.count(), candidate_block_rows)
    score_type = "long" if whole else "double"
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def group_by_tile(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        tile_columns = ["query_block", "block", "dimension"]
        tiled_df = df.select(
            "vec_id", "embedding", query_block, candidate_block, size("embedding")
        )
        return tiled_df.toDF("vec_id", "embedding", *tile_columns).groupBy(
            *tile_columns
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return arrow_schema.empty_table()
        return pa.table(
            _search_block(query_table, candidate_table, k, whole), schema=arrow_schema
        )

    left = group_by_tile(
        queries, assign_block(num_query_blocks), explode_blocks(num_candidate_blocks)
    )
    right = group_by_tile(
        candidates, explode_blocks(num_query_blocks), assign_block(num_candidate_blocks)
    )
    top_k_df = merge_top_k(left.cogroup(right).applyInArrow(search_tile, schema), k)
    if not whole:
        return top_k_df
    overflow = raise_error(
        format_string("a score of query %d overflows a long", "query_id")
    )
    score = when(F.abs("score") == _MAX_LONG, overflow).otherwise(col("score"))
    return top_k_df.withColumn("score", score)
