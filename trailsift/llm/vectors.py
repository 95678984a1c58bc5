"""Shared vector search helpers: input validation, bounded-size blocks and top-k ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from trailsift.llm.arrays import expand_ranges, find_run_starts


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to doubles, for the rows with a valid vector.

    Drops rows with a null id, and vectors that are null, empty or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector.
    """
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & (size("embedding") > 0) & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def squared_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def block_count(num_rows: int, block_rows: int) -> int:
    return max(1, -(-num_rows // block_rows))


def assign_block(num_blocks: int | Column) -> Column:
    """Assign each row to one of ``num_blocks`` blocks by hashing its ``vec_id``."""
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: int | Column) -> Column:
    """Replicate each row once per block on the other side of the join."""
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and embedding matrix of a non-empty table of equal-length vectors."""
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)


def inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs.

    Unlike matrix multiplication, this gives bitwise-identical results for identical pairs.
    """
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), 2048):
        chunk = slice(start, start + 2048)
        products[chunk] = (left[left_rows[chunk]] * right[right_rows[chunk]]).sum(
            axis=1
        )
    return products


def top_k_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, descending, with ties by smaller id."""
    order = np.lexsort((ids, -scores, queries))
    _, ranks = expand_ranges(
        np.diff(find_run_starts(queries[order]), append=len(order))
    )
    return order[ranks < k]


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-block results into a global top ``k``.

    Each task keeps only ``k`` rows per query before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )
