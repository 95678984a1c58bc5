"""Approximate nearest-neighbour search over sets by Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, xxhash64

from trailsift.operators.dedup import keep_first
from trailsift.operators.joins import join_lookup
from trailsift.operators.similarity.min_hash import likely_matches, min_hashes
from trailsift.operators.similarity.search import find_exact_matches, size_and_bitmap
from trailsift.stores.scratch import materialize

_TOLERANCE = 0.1
_SIGNATURE_WORDS = 3


def find_nearest_peers(members: DataFrame, threshold: float) -> DataFrame:
    """For each set with a peer at or above ``threshold``, return one within 0.1 of its best match.

    Identical sets are paired with each other and then deduplicated. A linear MinHash pass finds a
    good peer for most other sets. An exact search then looks for any peer for the unmatched sets,
    and for a peer better by at least the tolerance for the rest. All similarities are exact.
    """
    members = materialize(members, "members")
    fingerprint = struct(*(bit_xor(xxhash64(lit(-seed), "item")) for seed in (1, 2)))
    sets = members.groupBy("set_id").agg(
        *size_and_bitmap(), fingerprint.alias("fingerprint"), min_hashes()
    )
    fingerprint_groups = sets.groupBy("fingerprint").agg(
        F.min("set_id").alias("first_id"), F.max("set_id").alias("last_id")
    )
    sets = materialize(join_lookup(sets, fingerprint_groups, ["fingerprint"]), "sets")
    duplicate_pairs = sets.filter("first_id <> last_id").selectExpr(
        "set_id",
        "if(set_id = first_id, last_id, first_id) AS other_id",
        "1D AS similarity",
    )
    distinct_sets = sets.filter("set_id = first_id")
    lsh_matches = likely_matches(distinct_sets, members, threshold)
    symmetric_matches = lsh_matches.selectExpr(
        "stack(2, set_id, other_id, other_id, set_id) AS (set_id, other_id)",
        "similarity",
    )
    initial_peers = materialize(
        _best(duplicate_pairs.union(symmetric_matches)), "likely-peers"
    )

    set_thresholds = initial_peers.select(
        "set_id", (col("similarity") + _TOLERANCE).alias("wanted")
    )
    query_sets = distinct_sets.select("set_id", "size", "bitmap").join(
        set_thresholds, "set_id", "left"
    )
    query_sets = materialize(query_sets.fillna({"wanted": threshold}), "seekers")
    return _best(
        initial_peers.union(_find_qualifying_matches(query_sets, members, threshold))
    )


def _best(matches: DataFrame) -> DataFrame:
    return keep_first(matches, ["set_id"], [-col("similarity"), "other_id"])


def _find_qualifying_matches(
    query_sets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return every pair that meets the ``wanted`` similarity of its first set.

    Two sets can match with fewer shared items than a signature contains only if both are tiny.
    Those sets are searched separately with single-item signatures.
    """
    tiny_sets = query_sets.filter((_SIGNATURE_WORDS - 1) / col("size") >= threshold)
    matches = find_exact_matches(query_sets, members, threshold, _SIGNATURE_WORDS)
    return matches.union(find_exact_matches(tiny_sets, members, threshold, words=1))
