import math
import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.support import run_sql
from trailsift.operators.similarity.links import build_similarity_edges
from trailsift.operators.similarity.min_hash import find_band_neighbours, min_hashes
from trailsift.operators.similarity.peers import find_nearest_peers
from trailsift.operators.similarity.search import (
    generate_candidate_pairs,
    size_and_bitmap,
)
from trailsift.plans import sql_views
from trailsift.plans.hosts import similar_hosts


def jaccard(a, b):
    return len(a & b) / len(a | b)


def generate_similar_sets(seed, sizes, vocabulary):
    """Generate clusters of sets in which each set is a small mutation of the previous one."""
    rng, sets = random.Random(seed), {}
    words = [f"w{n}" for n in range(vocabulary)]
    for size in sizes:
        items = set(rng.sample(words, size))
        for _ in range(6):
            sets[f"s{len(sets):04}"] = items
            retained_items = rng.sample(
                sorted(items), len(items) - rng.randint(0, len(items) // 4)
            )
            items = {*retained_items, *rng.sample(words, rng.randint(0, 1 + size // 4))}
    return sets


def collect_similarity_links(spark, sets):
    rows = [(set_id, sorted(items)) for set_id, items in sets.items()]
    sets_df = spark.createDataFrame(rows, "set_id string, items array<string>")
    return build_similarity_edges(sets_df, 0.7).distinct().collect()


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def assert_peers_are_near_best(matches, sets, tolerance):
    best_scores = {
        a: max((jaccard(sets[a], sets[b]) for b in sets if b != a), default=0)
        for a in sets
    }
    assert len({set_id for set_id, *_ in matches}) == len(matches)
    for set_id, peer_id, similarity in matches:
        assert (
            peer_id != set_id
            and similarity == jaccard(sets[set_id], sets[peer_id]) >= 0.5
        )
    near_best_count = sum(
        similarity >= best_scores[set_id] - tolerance
        for set_id, _, similarity in matches
    )
    assert near_best_count >= 0.97 * sum(score >= 0.5 for score in best_scores.values())


def assert_no_peer_is_missed(matches, sets):
    best_scores = {
        a: max(jaccard(sets[a], sets[b]) for b in sets if b != a) for a in sets
    }
    expected_count = sum(score >= 0.5 for score in best_scores.values())
    assert len(matches) == expected_count == len({set_id for set_id, *_ in matches})
    for set_id, peer_id, similarity in matches:
        assert (
            peer_id != set_id
            and similarity == jaccard(sets[set_id], sets[peer_id]) >= 0.5
        )
        assert similarity + 0.1 >= best_scores[set_id]


def create_set_members_df(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return spark.createDataFrame(pa.table([*zip(*rows)], names=["set_id", "item"]))


@pytest.mark.parametrize(
    "sizes", [[3, 12, 14, 25], [*range(1, 31), *range(1, 31), 200]]
)
def test_connected_components_match_brute_force(spark, sizes):
    sets = generate_similar_sets(4, sizes, vocabulary=400)
    similar_pairs = [
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.7
    ]
    assert groups(sets, collect_similarity_links(spark, sets)) == groups(
        sets, similar_pairs
    )


@pytest.mark.parametrize("shared_words", [6, 20])
def test_edge_count_is_linear_for_large_cluster(spark, shared_words):
    sets = {
        f"s{n}": {*map(str, range(shared_words)), f"own{n // 2}"} for n in range(1500)
    }
    edges = collect_similarity_links(spark, sets)
    assert len(groups(sets, edges)) == 1
    assert len(edges) <= 3 * len(sets)


def test_edge_count_is_linear_for_large_near_duplicate_sets(spark):
    sets = {
        f"s{n}": {*map(str, range(20)), f"kind{n % 3}", f"own{n // 3}"}
        for n in range(1500)
    }
    edges = collect_similarity_links(spark, sets)
    assert len(groups(sets, edges)) == 1
    assert len(edges) <= 3 * len(sets)


@pytest.mark.parametrize("tolerance", [1e-9, 0.1])
def test_nearest_peers_are_within_tolerance_for_most_sets(spark, tolerance):
    sets = generate_similar_sets(5, [*range(1, 16)] * 12, vocabulary=30)
    matches = find_nearest_peers(create_set_members_df(spark, sets), 0.5).collect()
    assert_peers_are_near_best(matches, sets, tolerance)


def test_nearest_peers_have_full_recall_with_large_buckets(spark):
    rng = random.Random(0)
    sets = {n: set(rng.sample(range(40), 12)) for n in range(1_500)}
    assert_no_peer_is_missed(
        find_nearest_peers(create_set_members_df(spark, sets), 0.5).collect(), sets
    )


def test_finds_peers_missed_by_lsh_for_any_set_size(spark, monkeypatch):
    empty_df = spark.createDataFrame(
        [], "set_id string, other_id string, similarity double"
    )
    monkeypatch.setattr(
        "trailsift.operators.similarity.peers.likely_matches", lambda *_: empty_df
    )
    sets = generate_similar_sets(6, [*range(1, 41), 200], vocabulary=400)
    for size in (1, 2, 3, 16, 33):
        sets[f"half{size}"] = {f"{size}-{n}" for n in range(size)}
        sets[f"whole{size}"] = {f"{size}-{n}" for n in range(2 * size)}
    assert_no_peer_is_missed(
        find_nearest_peers(create_set_members_df(spark, sets), 0.5).collect(), sets
    )


def test_avoids_all_pairs_comparison_for_sets_without_rare_items(spark):
    rng, set_count = random.Random(0), 4_000
    members_df = create_set_members_df(
        spark, {n: rng.sample(range(200), 20) for n in range(set_count)}
    )
    sets_df = members_df.groupBy("set_id").agg(*size_and_bitmap(), min_hashes())
    assert (
        find_band_neighbours(sets_df, bands=32, neighbours=3).count()
        <= 32 * 3 * set_count
    )
    query_sets_df = sets_df.drop("min_hashes").selectExpr("*", "0.7D AS wanted")
    candidates_df = generate_candidate_pairs(
        query_sets_df, members_df, 0.7, words=3
    ).filter("set_id < other_id")
    assert candidates_df.count() < 0.015 * math.comb(set_count, 2)


def get_candidate_pairs(spark, sets, words):
    members_df = create_set_members_df(spark, sets)
    query_sets_df = (
        members_df.groupBy("set_id")
        .agg(*size_and_bitmap())
        .selectExpr("*", "0.7D AS wanted")
    )
    candidates_df = generate_candidate_pairs(
        query_sets_df, members_df, 0.7, words, max_partners=4
    )
    return candidates_df.select("set_id", "other_id")


def test_extending_signatures_of_long_posting_lists_preserves_recall(spark):
    sets = generate_similar_sets(7, [*range(1, 31)] * 2, vocabulary=45)
    similar_pairs = {
        (a, b) for a, b in combinations(sets, 2) if jaccard(sets[a], sets[b]) >= 0.7
    }
    assert similar_pairs <= {
        *get_candidate_pairs(spark, sets, words=1).distinct().collect()
    }


def test_candidate_count_grows_subquadratically(spark):
    rng = random.Random(0)
    sets = [*enumerate(rng.sample(range(200), 20) for _ in range(4_000))]
    small_count, medium_count, large_count = (
        get_candidate_pairs(spark, dict(sets[:set_count]), words=2).count()
        for set_count in (1000, 2000, 4000)
    )
    assert medium_count < 3 * small_count and large_count < 3 * medium_count


def test_similar_hosts_agree_with_brute_force(spark, data_dir):
    sql = f"""
        WITH {sql_views.EVENTS_CTE} SELECT host_name, list(action_key) FROM own
        WHERE host_name IS NOT NULL AND message IS NOT NULL GROUP BY host_name
    """
    sets = {host: set(actions) for host, actions in run_sql(data_dir, sql).fetchall()}
    assert_peers_are_near_best(similar_hosts(spark, data_dir).collect(), sets, 0.1)
