import math
import random
from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset
from trailsift.llm import queries
from trailsift.llm.mixing import plan_mix, explode_copies


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_excess_quota_of_small_sources_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 90, "b": 400, "é": 400, None: 100}
    docs = documents(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    targets = {
        row.source: row.target for row in plan_mix(docs, **queries.MIX_PARAMS).collect()
    }
    assert targets == pytest.approx({"B": 20, "a": 180, "b": 300, "é": 800, None: 200})


def bisect_root(increasing_fn, target, low, high):
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < target else (low, middle)
    return low


def test_targets_and_rates_match_bisection_reference(spark):
    rng = random.Random(1)
    weights = dict(zip("abcdefg", cycle([5, 2, 1])))
    sizes = {
        source: np.array(rng.choices(range(1, 90), k=rng.randint(5, 60)))
        for source in weights
    }

    def compute_targets(scale):
        return {
            source: min(scale * weights[source], 2 * doc_sizes.sum())
            for source, doc_sizes in sizes.items()
        }

    def compute_rates(tilt, doc_sizes):
        return np.minimum(np.exp(tilt * doc_sizes), 2)

    def solve_tilt(doc_sizes, target):
        return bisect_root(
            lambda tilt: compute_rates(tilt, doc_sizes) @ doc_sizes, target, -5, 5
        )

    word_budget = 1.5 * sum(map(sum, sizes.values()))
    expected_targets = compute_targets(
        bisect_root(
            lambda scale: sum(compute_targets(scale).values()),
            word_budget,
            0,
            word_budget,
        )
    )
    tilts = {
        source: solve_tilt(doc_sizes, expected_targets[source])
        for source, doc_sizes in sizes.items()
    }
    docs = documents(
        spark, [(0, "w " * size, source) for source in sizes for size in sizes[source]]
    )
    for row in plan_mix(docs, **queries.MIX_PARAMS).collect():
        assert row.target == pytest.approx(expected_targets[row.source])
        assert row.rate == pytest.approx(
            compute_rates(tilts[row.source], row["size"]), rel=1e-4
        )


def test_rates_are_exponentially_tilted_meet_targets_and_round_to_copies(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(300 ** rng.random()), rng.choice("abcd")) for n in range(1_200)
    ]
    rows += [(n, "one hot size", "c") for n in range(2_000, 4_000)]
    rows += [(None, text, "d") for text in EDGE_CASE_TEXTS]
    rows += [(1, None, "empty"), (2, "w " * 50_000, "c"), *rows[:20]]

    def build_plan(num_partitions):
        docs = with_conflicting_columns(documents(spark, rows, num_partitions), "size")
        return plan_mix(docs, weights=(3, 2, 1), total_share=1.1, max_copies=3)

    plan_rows = (plan_df := build_plan(3)).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.source) for row in plan_rows
    ) == to_multiset(rows)
    assert all(
        row["size"] == len(split_words(row.text)) and row.lot == "extra"
        for row in plan_rows
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in plan_rows
    )
    for source_rows in group_by_source(plan_rows).values():
        target = source_rows[0].target
        assert sum(row.rate * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert sum(row.copies * row["size"] for row in source_rows) == pytest.approx(
            target, rel=0.002
        )
        tilts = [
            math.log(row.rate) / row["size"]
            for row in source_rows
            if 1e-9 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert to_multiset(build_plan(1)) == to_multiset(plan_rows)
    assert explode_copies(plan_df).count() == sum(row.copies for row in plan_rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_sources_without_words_get_zero_target_and_copies(spark, rows):
    plan_df = plan_mix(documents(spark, rows), **queries.MIX_PARAMS)
    assert plan_df.select("target", "copies").collect() == [(0.0, 0)] * len(rows)


def test_source_mix_meets_targets_on_sample_corpus(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "source")
    rows = queries.source_mix(spark, sample_dir).join(docs, "doc_id").collect()
    source_groups = group_by_source(rows).values()
    total_words = sum(row["size"] for row in rows)
    assert sum(source_rows[0].target for source_rows in source_groups) == pytest.approx(
        1.5 * total_words
    )
    for source_rows in source_groups:
        assert sum(row["size"] for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.02
        )
