import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_catalog_df,
    column,
    document,
    create_events_df,
    create_df,
)
from trailsift.functions.search import is_account
from trailsift.operators import dedup, extract
from trailsift.operators.bloom import build_bloom_filter, probe_bloom_filter
from trailsift.operators.indices import IndexSet
from trailsift.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
    with_global_row_number,
)
from trailsift.operators.ranges import aggregate_covering_ranges
from trailsift.operators.saved_searches import run_searches
from trailsift.plans.search import FILTER_ALL_SQL
from trailsift.schemas import HOST_ACTION_KEY
from trailsift.sources.snapshot import Snapshot

pytestmark = pytest.mark.usefixtures("many_partitions")

# Each deduplication strategy keeps a different subset of these rows. Labels are index name + seq.
AUDIT_TRAIL = {
    "a1": ("Logon ok. id 1", "h1", "sa"),
    "a2": ("Logon ok. id 2", "h1", "sa"),
    "a3": ("Logon ok. id 3", "h2", "sa"),
    "a4": ("Logoff. id 4", "h1", "bob"),
    "a5": ("LOGON OK. id 5", "h1", "sa"),
    "b1": ("\tLogon ok . id 6", "h1", "sa"),
    "b2": (" Logon ok ", "h1", "sa"),
    "b3": ("Service started. x", None, "sa"),
    "b4": (None, "h3", "sa"),
    "b5": (".hidden", "h3", "sa"),
    "b6": ("Logon ok. y", "h4", "SA"),
    "b7": ("From 192.0.2.1 denied", "h2", "sa"),
    "c1": ("Logoff.", "h5", "sa_svc"),
}


@pytest.fixture
def trail(spark):
    documents = [
        document(*row, index=label[0], seq=int(label[1]))
        for label, row in AUDIT_TRAIL.items()
    ]
    return create_events_df(spark, documents[::-1])


@pytest.fixture
def actions(trail):
    return extract.extract_account_actions(trail, "sa")


def labels(df):
    return " ".join(sorted(f"{row.index_name}{row.seq}" for row in df.collect()))


def test_account_filters(trail):
    assert labels(trail.filter(~is_account("sa"))) == "a4 b6 c1"
    assert labels(trail.filter(~is_account("sa", by_word=True))) == "a4 c1"


def test_strict_extraction_reports_missing_fields_of_rejected_rows(trail):
    required_columns = ["host_name", "message"]
    assert (
        extract.extract_strict(trail, required_columns).count() == len(AUDIT_TRAIL) - 2
    )
    expected = [("b", 3, "host.name"), ("b", 4, "message")]
    assert to_multiset(
        extract.find_strict_rejects(trail, required_columns)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("keys", "kept"),
    [
        (["host_name"], "a1 a3 b3 b4"),
        (HOST_ACTION_KEY, "a1 a3 a5 b2 b3 b4 b7"),
        (["index_name", *HOST_ACTION_KEY], "a1 a3 a5 b1 b2 b3 b4 b7"),
    ],
)
def test_keep_first(actions, keys, kept):
    assert labels(dedup.keep_first(actions, keys)) == kept


def test_keep_first_per_action_ignores_case_whitespace_and_host(actions):
    assert labels(dedup.keep_first_per_action(actions)) == "a1 b3 b4 b7"


def test_keep_first_index_rows_retains_duplicates_within_first_index(actions):
    assert labels(dedup.keep_first_index_rows(actions)) == "a1 a2 a3 a5 b2 b3 b4 b5 b7"


def test_known_keys_are_excluded(actions):
    known_keys_df = actions.filter("index_name = 'a'").select(*HOST_ACTION_KEY)
    assert labels(dedup.exclude_known(actions, known_keys_df)) == "b2 b3 b4 b5 b7"
    assert labels(dedup.keep_first_unreported(actions, known_keys_df)) == "b2 b3 b4 b7"


@pytest.mark.parametrize("page_size", [1, 10])
def test_index_set_filters_with_single_and_multiple_pages(spark, trail, page_size):
    indices = IndexSet(create_catalog_df(spark, "a", "c", "absent"), page_size)
    assert column(indices.table, "index_name") == ["a", "absent", "c"]
    assert labels(indices.keep(trail)) == "a1 a2 a3 a4 a5 c1"
    assert labels(indices.skip(trail)) == "b1 b2 b3 b4 b5 b6 b7"


def test_searches_over_inline_limit_fall_back_to_join(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    matches_df = run_searches(
        snapshot.events(), snapshot.search_clauses(), max_inline=0
    )
    assert_matches_sql(matches_df, data_dir, FILTER_ALL_SQL)


@pytest.mark.parametrize("max_inline", [0, 10])
def test_inline_and_join_searches_tokenize_new_unicode_letters_consistently(
    spark, max_inline
):
    text = "old\u2c5fnew"
    clauses_df = create_df(spark, "search_clauses", [(1, "match", "message", text)])
    assert (
        run_searches(
            create_events_df(spark, [document(text)]), clauses_df, max_inline
        ).count()
        == 1
    )


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(1)
    keys = ["hot"] * 1500 + [None] * 700 + [f"k{n // 3}" for n in range(300)]
    rows = [
        (key, position, rng.choice([None, rng.randrange(-9, 99)]))
        for position, key in enumerate(keys)
    ]
    result_df = with_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, at int, value int"
        ),
        ["key"],
        ["at"],
        total=running_sum(coalesce("value", lit(0))),
        record=running_max(col("value"), includes_own_row=False),
    )
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        group, seen = list(group), set()
        for row, total in zip(group, accumulate(value or 0 for *_, value in group)):
            expected.append((*row, total, max(seen - {None}, default=None)))
            seen.add(row[2])
    assert to_multiset(result_df) == to_multiset(expected)


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = with_global_row_number(spark.range(0, 3000, 3).repartition(5), ["id"])
    assert to_multiset(numbered_df) == to_multiset((3 * n, n + 1) for n in range(1000))


def test_covering_range_aggregates_match_brute_force(spark):
    rng = random.Random(2)
    ranges = [
        (rng.choice("ab"), *sorted(rng.sample(range(1, 70), 2)), n) for n in range(200)
    ]
    points = [(key, point) for key in "abc" for point in range(1, 72)]
    result_df = aggregate_covering_ranges(
        spark.createDataFrame(points, "key string, point long"),
        spark.createDataFrame(
            ranges, "key string, low long, high long, total long"
        ).withColumn("least", col("total")),
        ["key"],
        total=F.sum,
        least=F.min,
    )
    expected = []
    for key, point in points:
        values = [
            value for k, low, high, value in ranges if k == key and low <= point < high
        ]
        expected.append(
            (key, point, sum(values) if values else None, min(values, default=None))
        )
    assert to_multiset(result_df) == to_multiset(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id", "concat('host-', id % 500) AS a", "string(id) AS b"
    )
    bloom_df = build_bloom_filter(keys_df.filter("id < 20000").select("a", "b"))
    by_membership = probe_bloom_filter(keys_df, ["a", "b"], bloom_df).groupBy(
        col("id") < 20_000
    )
    positive_rates = dict(
        by_membership.agg(avg(col("maybe_known").cast("int"))).collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.005
    assert bloom_df.count() * 64 < 20_000 * 2
