"""Approximate cosine search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised independently, and the pair of centroids identifies the
vector's cell. A query probes cells in order of summed distance, and the candidates in those cells
are reranked by exact cosine similarity. The number of cells to probe is calibrated on a sample.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    lit,
    size,
    sqrt,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trailsift.llm.arrays import lengths_to_offsets, range_indices, find_run_starts
from trailsift.llm.exact_search import exact_top_k
from trailsift.llm.vectors import (
    top_k_indices,
    block_count,
    explode_blocks,
    to_ids_and_matrix,
    inner_products,
    assign_block,
    merge_top_k,
    squared_norm,
)
from trailsift.operators.joins import join_lookup
from trailsift.stores.scratch import materialize

MAX_CENTROIDS = 1_024

_ENTRIES_PER_CELL = 8
_KMEANS_ITERATIONS = 10
_HEAP_GRID_SIZE = 16
_BLOCKS_PER_CORE = 4
_MIN_BLOCK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_subvectors(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(_l2_normalize(matrix), 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, block_count(len(points), 2_048))
    return np.concatenate(
        [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(unique_points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unique_points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _sample_vectors(vectors: DataFrame, num_rows: int, salt: str) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id", lit(salt))).limit(num_rows)


def cells_by_distance(row_dists: np.ndarray, col_dists: np.ndarray) -> Iterator[int]:
    """Lazily yield cells ``i * len(col_dists) + j`` by ascending ``row_dists[i] + col_dists[j]``."""
    rows = np.argsort(row_dists, kind="stable")
    columns = np.argsort(col_dists, kind="stable")
    sorted_row_dists = row_dists[rows].tolist()
    sorted_col_dists = col_dists[columns].tolist()
    rows = (rows * len(col_dists)).tolist()
    columns = columns.tolist()
    heap = [(sorted_row_dists[0] + sorted_col_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] + columns[j]
        if j + 1 < len(sorted_col_dists):
            heapq.heappush(
                heap, (sorted_row_dists[i] + sorted_col_dists[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < len(sorted_row_dists):
            heapq.heappush(
                heap, (sorted_row_dists[i + 1] + sorted_col_dists[0], i + 1, 0)
            )


def nearest_cells(
    row_dists: np.ndarray,
    col_dists: np.ndarray,
    cell_sizes: np.ndarray,
    depth: int,
    min_entries: int,
) -> tuple[np.ndarray, float]:
    """Return a query's ``depth`` nearest cells and the distance to the farthest one returned.

    More cells are included if needed to cover ``min_entries`` entries. For large codebooks, the
    heap iterates over tiles of centroids that are adjacent in distance order, so it takes at most
    a few hundred steps regardless of the number of cells.
    """
    stride = -(-max(len(row_dists), len(col_dists)) // _HEAP_GRID_SIZE)
    rows = np.argsort(row_dists, kind="stable")
    columns = np.argsort(col_dists, kind="stable")
    sorted_row_dists = row_dists[rows]
    sorted_col_dists = col_dists[columns]
    grid_width = len(columns[::stride])

    def select_nearest(tiles: list[np.ndarray]) -> tuple[np.ndarray, float]:
        cells = np.concatenate(tiles, axis=None)
        cell_dists = (
            row_dists[cells // len(col_dists)] + col_dists[cells % len(col_dists)]
        )
        order = np.argsort(cell_dists)
        cells_needed = max(
            depth, cell_sizes[cells[order]].cumsum().searchsorted(min_entries) + 1
        )
        max_dist = cell_dists[order[:cells_needed][-1]]
        return cells[cell_dists <= max_dist], max_dist

    visited_tiles = []
    cell_count = 0
    entry_count = 0
    dist_limit = np.inf
    for tile in cells_by_distance(
        sorted_row_dists[::stride], sorted_col_dists[::stride]
    ):
        i = tile // grid_width * stride
        j = tile % grid_width * stride
        if sorted_row_dists[i] + sorted_col_dists[j] > dist_limit:
            break
        visited_tiles.append(
            rows[i : i + stride, None] * len(col_dists) + columns[j : j + stride]
        )
        if dist_limit == np.inf:
            cell_count += visited_tiles[-1].size
            entry_count += (
                cell_sizes[visited_tiles[-1]].sum() if entry_count < min_entries else 0
            )
            if cell_count >= depth and entry_count >= min_entries:
                _, dist_limit = select_nearest(visited_tiles)
    return select_nearest(visited_tiles)


def _rerank(
    block_queries: pa.Table, entries: pa.Table, codebooks: list[np.ndarray], k: int
) -> pa.Table:
    """Return each query's top ``k`` entries in one block, from cells within its distance ``limit``."""
    if not (block_queries.num_rows and entries.num_rows):
        return _RESULT_SCHEMA.empty_table()
    entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    (query_ids, queries), (ids, matrix) = to_ids_and_matrix(
        block_queries
    ), to_ids_and_matrix(entries)
    # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be neighbours.
    duplicate_groups = np.unique(matrix, axis=0, return_inverse=True)[1]
    eligible = np.sort(top_k_indices(duplicate_groups, ids, np.zeros(len(ids)), k + 1))
    ids = ids[eligible]
    matrix = matrix[eligible]
    cells = entries["cell"].to_numpy()[eligible]
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(matrix, axis=1)
    unit_queries = _l2_normalize(queries)
    unit_vectors = _l2_normalize(matrix)

    row_dists, col_dists = map(_distances, _split_subvectors(queries), codebooks)
    dist_limits = block_queries["limit"].to_numpy() + _ROUNDING_TOLERANCE
    top_scores = np.full((len(queries), k + 1), -np.inf)
    candidate_pairs = []
    for entry_indices in np.split(np.arange(len(cells)), find_run_starts(cells)[1:]):
        i, j = divmod(cells[entry_indices[0]], len(codebooks[1]))
        query_indices = np.flatnonzero(row_dists[:, i] + col_dists[:, j] <= dist_limits)
        for rows in np.array_split(
            query_indices, block_count(len(query_indices) * len(entry_indices), 1 << 20)
        ):
            approx_scores = unit_queries[rows] @ unit_vectors[entry_indices].T
            top_scores[rows] = np.sort(
                np.hstack([top_scores[rows], approx_scores]), axis=1
            )[:, -k - 1 :]
            row, column = np.nonzero(
                approx_scores >= top_scores[rows, :1] - _ROUNDING_TOLERANCE
            )
            candidate_pairs.append([rows[row], entry_indices[column]])
    rows, columns = np.concatenate(candidate_pairs, axis=1)
    is_not_self = query_ids[rows] != ids[columns]
    rows = rows[is_not_self]
    columns = columns[is_not_self]
    scores = inner_products(queries, matrix, rows, columns) / (
        query_norms[rows] * norms[columns]
    )
    top_k = top_k_indices(rows, ids[columns], scores, k)
    return pa.table(
        [query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]],
        schema=_RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index over vectors of one dimension, each assigned to a ``cell``.

    The driver and tasks hold only the codebooks and the sizes of at most
    ``MAX_CENTROIDS ** 2`` cells.
    """

    codebooks: list[np.ndarray]
    cell_sizes: np.ndarray
    entries: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 32_768) -> "MultiIndex":
        """Fit the codebooks on at most ``sample_rows`` vectors, and index every vector."""
        num_centroids = min(
            math.isqrt(vectors.count() // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        _, sample = to_ids_and_matrix(
            _sample_vectors(vectors, sample_rows, "codebooks").toArrow()
        )
        codebooks = [
            _fit_k_means(subvectors, num_centroids)
            for subvectors in _split_subvectors(sample)
        ]

        @arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            subvectors = _split_subvectors(
                embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
            )
            row_codes, col_codes = map(_assign_to_centroids, subvectors, codebooks)
            return pa.array(row_codes * len(codebooks[1]) + col_codes)

        cell = assign_cell("embedding").alias("cell")
        entries = materialize(vectors.select("vec_id", "embedding", cell), "entries")
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(codebooks, cell_sizes, entries)

    def depth_for(self, recall: float, k: int, probe_rows: int = 256) -> int:
        """Estimate the number of cells to probe to reach ``recall``.

        The ground truth is the exact top ``k`` neighbours of ``probe_rows`` sampled entries.
        """
        norms = array_repeat(sqrt(squared_norm("embedding")), size("embedding"))
        normalized = zip_with("embedding", norms, lambda x, norm: x / norm)
        unit_vectors = self.entries.select("vec_id", normalized.alias("embedding"))
        sample_queries = materialize(
            _sample_vectors(unit_vectors, probe_rows, "probes"), "probes"
        )
        ground_truth = broadcast(exact_top_k(sample_queries, unit_vectors, k)).join(
            self.entries, "vec_id"
        )
        ground_truth = ground_truth.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("cell")
        )
        depths = []
        for _, cells, embedding in ground_truth.join(
            sample_queries, "vec_id"
        ).collect():
            row_dists, col_dists = map(
                _distances, _split_subvectors(np.array([embedding])), self.codebooks
            )
            cell_dists = (row_dists.T + col_dists).ravel()
            depths += [
                np.count_nonzero(cell_dists <= cell_dists[cell] + _ROUNDING_TOLERANCE)
                for cell in cells
            ]
        return int(np.quantile(depths or [1], recall, method="higher"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        depth: int,
        query_block_rows: int = 4_096,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return each query's top ``k`` from ``depth`` cells, or more if they hold too few entries.

        Cells are concatenated and split into blocks of about ``block_rows`` entries, or fewer if
        cores would otherwise be idle, so a skewed cell is spread over several tasks. Each query is
        routed to a block with only its distance limit, not a list of cells. A block is replicated
        once per ``query_block_rows`` queries routed to it.
        """
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        num_tasks = (
            _BLOCKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        block_rows = min(
            block_rows, max(block_count(cell_offsets[-1], num_tasks), _MIN_BLOCK_ROWS)
        )

        def find_candidate_blocks(
            row_dists: np.ndarray, col_dists: np.ndarray
        ) -> tuple[np.ndarray, float]:
            cells, dist_limit = nearest_cells(
                row_dists, col_dists, cell_sizes, depth, k + 1
            )
            cells = cells[cell_sizes[cells] > 0]
            first_blocks = cell_offsets[cells] // block_rows
            last_blocks = (cell_offsets[cells + 1] - 1) // block_rows
            return (
                np.unique(range_indices(first_blocks, last_blocks - first_blocks + 1)),
                dist_limit,
            )

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(max_chunksize=64):
                    _, matrix = to_ids_and_matrix(pa.table(chunk))
                    distances = map(_distances, _split_subvectors(matrix), codebooks)
                    blocks, dist_limits = zip(*map(find_candidate_blocks, *distances))
                    rows = np.arange(len(blocks)).repeat([*map(len, blocks)])
                    routed_chunk = chunk.append_column(
                        "limit", pa.array(dist_limits)
                    ).take(rows)
                    yield routed_chunk.append_column(
                        "block", pa.array(np.concatenate(blocks))
                    )

        @arrow_udf("long")
        def assign_entry_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            start = cell_offsets[cells.to_numpy()]
            end = cell_offsets[cells.to_numpy() + 1]
            return pa.array((start + hashes.to_numpy() % (end - start)) // block_rows)

        schema = "vec_id long, embedding array<double>, limit double, block long"
        routed_queries = queries.select("vec_id", "embedding").mapInArrow(
            route_queries, schema
        )
        routed_queries = materialize(routed_queries, "visits")
        num_replicas = ceil(count("*") / query_block_rows).cast("int").alias("parts")
        replica_counts = routed_queries.groupBy("block").agg(num_replicas)
        entries = self.entries.withColumn(
            "block", assign_entry_block("cell", xxhash64("vec_id"))
        )
        routed_queries, entries = (
            join_lookup(df, replica_counts, ["block"])
            for df in (routed_queries, entries)
        )
        routed_queries = routed_queries.withColumn(
            "query_block", assign_block(col("parts"))
        ).drop("parts")
        entries = entries.withColumn("query_block", explode_blocks(col("parts"))).drop(
            "parts"
        )
        left, right = (
            df.groupBy("block", "query_block") for df in (routed_queries, entries)
        )
        candidates = left.cogroup(right).applyInArrow(
            lambda block_queries, block_entries: _rerank(
                block_queries, block_entries, codebooks, k
            ),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        return merge_top_k(candidates, k)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, recall: float = 0.98
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by cosine similarity.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``filter_valid_vectors``, which handles nulls and duplicate ids,
    and should ideally be materialized. Zero vectors are excluded. A separate index is built for
    each dimension and searched deeply enough for the expected ``recall``. A query never matches
    its own id, ties go to the smaller id, a query with fewer than ``k`` candidates gets all of
    them, and an empty input on either side yields no rows. Other columns are ignored.
    """
    is_nonzero = squared_norm("embedding") > 0
    queries, vectors = queries.where(is_nonzero), vectors.where(is_nonzero)
    embedding_dim = size("embedding")
    results = merge_top_k(
        queries.sparkSession.createDataFrame(_RESULT_SCHEMA.empty_table()), k
    )
    query_dims, vector_dims = (
        {*df.select(embedding_dim).distinct().collect()} for df in (queries, vectors)
    )
    for (dimension,) in sorted(query_dims & vector_dims):
        index = MultiIndex.build(vectors.where(embedding_dim == dimension))
        depth = index.depth_for(recall, k)
        results = results.union(
            index.search(queries.where(embedding_dim == dimension), k, depth)
        )
    return results
