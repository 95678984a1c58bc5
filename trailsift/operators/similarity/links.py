"""Construction of a sparse similarity graph that preserves connected components."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    explode,
    getbit,
    struct,
    when,
)

from trailsift.operators.graph import connected_components
from trailsift.operators.joins import join_lookup
from trailsift.operators.similarity.min_hash import likely_matches, min_hashes
from trailsift.operators.similarity.search import (
    find_exact_matches,
    jaccard,
    size_and_bitmap,
)
from trailsift.stores.scratch import materialize

# A set counts as small if at most this many of its subsets could be its intersection with a
# similar set. At a threshold of 0.7, that means up to 13 items.
_MAX_SUBSETS_PER_SET = 400
_MAX_SMALL_SET_SIZE = 16

# With fewer sets than this, pruning comparisons costs more than it saves.
_MIN_GROUP_SIZE = 32

_SIGNATURE_WORDS = 3


def build_similarity_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges with the same connected components as the graph of all similar pairs.

    ``sets`` has a ``set_id`` and a sorted array of distinct ``items``. Two sets are similar if
    their Jaccard similarity is at least ``threshold``. Mutually similar sets produce a star
    rather than one edge per pair.
    """
    max_small_size = _small_set_size_limit(threshold)
    edges = _link_small_sets(
        sets.filter(F.size("items") <= max_small_size), max_small_size, threshold
    )
    if sets.filter(F.size("items") > max_small_size).isEmpty():
        return edges
    large_set_candidates = sets.filter(
        F.size("items") / (max_small_size + 1) >= threshold
    )
    return edges.union(
        _link_large_sets(large_set_candidates, max_small_size, threshold)
    )


def _small_set_size_limit(threshold: float) -> int:
    def count_subsets(size: int) -> int:
        return sum(math.comb(size, k) for k in range(size + 1) if k / size >= threshold)

    return max(
        size
        for size in range(1, _MAX_SMALL_SET_SIZE + 1)
        if count_subsets(size) <= _MAX_SUBSETS_PER_SET
    )


def _link_small_sets(sets: DataFrame, max_size: int, threshold: float) -> DataFrame:
    """Link small sets by joining on the subsets that could be their intersection with another.

    If a shared subset makes a set similar to any other, it also makes it similar to the smallest
    set containing that subset, so one edge to the smallest is enough.
    """
    size, mask = col("size"), col("mask")
    masks = (
        sets.sparkSession.range(1, max_size + 1, numPartitions=1)
        .selectExpr(
            "int(id) AS size", "explode(sequence(1, shiftleft(1, int(id)) - 1)) AS mask"
        )
        .filter(bit_count(mask) / size >= threshold)
    )
    # Safe to broadcast: at most _MAX_SUBSETS_PER_SET * _MAX_SMALL_SET_SIZE masks.
    masked = sets.withColumn("size", F.size("items")).join(broadcast(masks), "size")
    subset = F.filter("items", lambda _, index: getbit(mask, index) == 1)
    subsets = masked.select("set_id", "size", subset.alias("subset"))
    smallest_sets = subsets.groupBy("subset").agg(
        F.min(struct("size", "set_id")).alias("smallest")
    )
    matches = join_lookup(subsets, smallest_sets, ["subset"]).filter(
        jaccard(F.size("subset"), "size", "smallest.size") >= threshold
    )
    return matches.select("set_id", "smallest.set_id").toDF("src", "dst")


def _link_large_sets(
    sets: DataFrame, max_small_size: int, threshold: float
) -> DataFrame:
    """Connect each large set to all sets similar to it.

    A linear MinHash pass first finds clusters of similar sets. The exact search then skips pairs
    within the same large cluster, which account for nearly all similar pairs.
    """
    members = materialize(
        sets.select("set_id", explode("items").alias("item")), "members"
    )
    sketches = members.groupBy("set_id").agg(*size_and_bitmap(), min_hashes())
    query_sets = sketches.drop("min_hashes")
    query_sets = query_sets.withColumn(
        "wanted", when(col("size") > max_small_size, threshold)
    )
    words = max(1, min(_SIGNATURE_WORDS, int(threshold * (max_small_size + 1))))
    if sets.count() < _MIN_GROUP_SIZE:
        return _to_edges(find_exact_matches(query_sets, members, threshold, words))

    lsh_edges = _to_edges(
        likely_matches(sketches, members, threshold, bands=16, neighbours=1)
    )
    clusters = connected_components(lsh_edges).toDF("set_id", "group")
    large_clusters = (
        clusters.groupBy("group").count().filter(col("count") >= _MIN_GROUP_SIZE)
    )
    query_sets = query_sets.join(
        join_lookup(clusters, large_clusters, ["group"], "left_semi"), "set_id", "left"
    )
    return _to_edges(find_exact_matches(query_sets, members, threshold, words)).union(
        clusters
    )


def _to_edges(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("set_id AS src", "other_id AS dst")
