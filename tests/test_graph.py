import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import to_multiset, document, create_events_df, at_minute
from trailsift.analytics import sign_ins
from trailsift.operators import graph
from trailsift.operators.graph import connected_components
from trailsift.plans.sign_ins import rank_hosts
from trailsift.sources.snapshot import Snapshot


def make_sign_in(source, target, minute=0):
    return document(host=target, user="ann", workstation=source, ts=at_minute(minute))


def test_connected_components_of_long_chains_and_star_graph(spark):
    ordered_nodes = list(range(400))
    shuffled_nodes = random.Random(3).sample(range(1000, 1400), 400)
    star_edges = [(2999, node) for node in range(2000, 2999)]
    edges = [
        *pairwise(ordered_nodes),
        *pairwise(shuffled_nodes),
        *star_edges,
        *star_edges,
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    nodes = [*ordered_nodes, *shuffled_nodes, *range(2000, 3000)]
    assert to_multiset(components_df) == to_multiset(
        (node, node // 1000 * 1000) for node in nodes
    )


def test_shortest_paths_on_long_chain_break_ties_by_smallest_target(spark):
    chain = [f"m{n:02}" for n in range(600)]
    documents = [
        document(host="t2"),
        document(host="t1"),
        make_sign_in("t1", "downstream"),
    ]
    documents += [make_sign_in("m00", "t2"), make_sign_in("m00", "t1")]
    documents += [make_sign_in(src, dst) for dst, src in pairwise(chain)]
    expected = [
        ("t1", 0, "t1"),
        ("t2", 0, "t2"),
        *((m, n + 1, "t1") for n, m in enumerate(chain)),
    ]
    assert to_multiset(
        sign_ins.paths_to_account_hosts(create_events_df(spark, documents), "sa")
    ) == to_multiset(expected)


def test_exposure_only_propagates_forward_in_time(spark):
    documents = [
        document(host="origin", ts=at_minute(10)),
        document(host="c", ts=at_minute(90)),
        make_sign_in("origin", "too-early", 9),
        make_sign_in("origin", "c", 50),
        make_sign_in("origin", "a", 10),
        make_sign_in("a", "b", 10),
        make_sign_in("b", "c", 20),
        make_sign_in("c", "d", 30),
    ]
    assert to_multiset(
        sign_ins.exposure_spread(create_events_df(spark, documents), "sa")
    ) == to_multiset(
        [
            ("origin", at_minute(10), at_minute(10)),
            ("a", at_minute(10), None),
            ("b", at_minute(10), None),
            ("c", at_minute(20), at_minute(90)),
            ("d", at_minute(30), None),
        ]
    )


def test_exposure_on_long_chain_stops_at_out_of_order_edge(spark):
    minutes = [*range(300), 298, *range(301, 400)]
    documents = [
        make_sign_in(f"m{n}", f"m{n + 1}", minute) for n, minute in enumerate(minutes)
    ]
    exposed_df = sign_ins.exposure_spread(
        create_events_df(spark, [document(host="m0"), *documents]), "sa"
    )
    expected = [
        ("m0", at_minute(0)),
        *((f"m{n + 1}", at_minute(n)) for n in range(300)),
    ]
    assert to_multiset(exposed_df.drop("first_sa_ts")) == to_multiset(expected)


@pytest.mark.parametrize(
    "analysis", [sign_ins.exposure_spread, sign_ins.paths_to_account_hosts]
)
def test_chain_of_repeated_bidirectional_edges_converges_in_few_iterations(
    spark, monkeypatch, analysis
):
    materialized_names = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args: materialized_names.append(args[1]) or original_materialize(*args),
    )
    edges = [
        (f"m{n}", f"m{n + 1}", 2 * n + offset) for n in range(200) for offset in (0, 1)
    ]
    documents = [
        make_sign_in(*endpoints, minute)
        for a, b, minute in edges
        for endpoints in ((a, b), (b, a))
    ]
    rows = analysis(
        create_events_df(spark, [document(host="m0"), *documents]), "sa"
    ).collect()
    is_temporal = analysis is sign_ins.exposure_spread
    expected = {
        f"m{n}": at_minute(max(2 * n - 2, 0)) if is_temporal else n for n in range(201)
    }
    assert (
        dict(row[:2] for row in rows) == expected
        and materialized_names.count("frontier") < 20
    )


def test_pagerank_is_within_one_percent_of_exact_solution(spark, data_dir):
    ranks = rank_hosts(spark, data_dir).collect()
    node_index = {row.machine: n for n, row in enumerate(ranks)}
    num_nodes = len(ranks)
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge in sign_ins.get_remote_sign_ins(
        Snapshot(spark, data_dir).events()
    ).collect():
        adjacency[node_index[edge.dst], node_index[edge.src]] = 1
    transitions = np.where(adjacency.any(axis=0), adjacency, 1)
    exact_ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions / transitions.sum(axis=0),
        [0.15 / num_nodes] * num_nodes,
    )
    assert [row.rank_score for row in ranks] == pytest.approx(exact_ranks, rel=0.01)
    assert [row.in_links for row in ranks] == list(adjacency.sum(axis=1))
    assert [row.out_links for row in ranks] == list(adjacency.sum(axis=0))
