"""Tests that compare sketch estimates and samples with exact counts."""

import math
from collections import Counter

import pytest

from tests.support import to_multiset, document, create_events_df, run_sql
from trailsift.analytics import actions
from trailsift.jobs import summaries
from trailsift.plans import estimates, quality
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot


def run_exact_query(data_dir, query):
    return run_sql(
        data_dir, f"WITH {sql.EVENTS_CTE}, {sql.KNOWN_KEYS_CTE} {query}"
    ).fetchall()


def assert_counts_are_close(result_df, expected_rows):
    actual = {row[0]: row[1:] for row in result_df.collect()}
    assert len(actual) == len(expected_rows)
    for key, document_count, *distinct_counts in expected_rows:
        assert actual[key][0] == document_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_hosts_per_account(spark, data_dir):
    subquery = sql.with_defaults(
        "(SELECT *, host_name AS named_host FROM flat WHERE user_name IS NOT NULL)"
    )
    query = f"""
        SELECT user_name, count(*), count(DISTINCT named_host),
            count(DISTINCT (host_name, short_message))
        FROM {subquery} GROUP BY user_name
    """
    result_df = estimates.approx_hosts_per_account(spark, data_dir)
    assert_counts_are_close(result_df, run_exact_query(data_dir, query))


@pytest.mark.usefixtures("many_partitions")
def test_key_growth(spark, data_dir):
    query = f"""
        SELECT index_name, sum(n), count(*), sum(sum(is_new::INT)) OVER (ORDER BY index_name)
        FROM (
            SELECT index_name, count(*) AS n, index_name = min(index_name)
                OVER (PARTITION BY user_name, host_name, short_message) AS is_new
            FROM {sql.with_defaults("flat")} GROUP BY index_name, user_name, host_name, short_message
        )
        GROUP BY index_name
    """
    assert_counts_are_close(
        estimates.approx_key_growth(spark, data_dir), run_exact_query(data_dir, query)
    )


# Only the large snapshot has more distinct pairs than the sketch can hold.
@pytest.mark.parametrize("data_dir", ["odd_dir", "large_dir"], indirect=True)
def test_heavy_hitter_pairs(spark, data_dir):
    exact_counts = Counter(
        run_exact_query(
            data_dir,
            f"SELECT host_name, short_message FROM {sql.with_defaults('flat')}",
        )
    )
    total = exact_counts.total()
    rows = estimates.heavy_host_actions(spark, data_dir).collect()
    approx_counts = {row[:2]: row.approx_documents for row in rows}
    assert len(approx_counts) == len(rows) and {
        row.total_documents for row in rows
    } == {total}
    assert {
        pair for pair, count in exact_counts.items() if count >= total / 1000
    } <= approx_counts.keys()
    for pair, count in approx_counts.items():
        assert (
            exact_counts[pair] >= total / 2000
            and abs(count - exact_counts[pair]) <= total / 2000
        )


def test_only_new_and_grown_indices_are_sketched(spark, tmp_path):
    initial_docs = [
        *map(document, "ab"),
        *(document(text, index="idx-b") for text in "bc"),
    ]
    summaries.track_key_growth(create_events_df(spark, initial_docs), str(tmp_path))
    updated_docs = [
        *initial_docs,
        *(document(text, index="idx-b") for text in "cde"),
        document("a", index="z"),
    ]
    growth_df = summaries.track_key_growth(
        create_events_df(spark, updated_docs), str(tmp_path)
    )
    assert sorted(growth_df.collect()) == [
        ("idx-a", 2, 2, 2),
        ("idx-b", 5, 4, 5),
        ("z", 1, 1, 5),
    ]
    second_run_rows = (
        spark.read.parquet(f"{tmp_path}/key_sketches").filter("run_no = 2").collect()
    )
    assert {row.index_name for row in second_run_rows} == {"idx-b", "z"}


def test_lag_quantiles(spark, data_dir):
    query = """
        SELECT index_name, list_sort(list((epoch_us(ingested_at) - epoch_us(ts)) / 1e6))
        FROM flat WHERE ts IS NOT NULL AND ingested_at IS NOT NULL GROUP BY index_name
    """
    lags_by_index = dict(run_exact_query(data_dir, query))
    rows = quality.ingest_lag_quantiles(spark, data_dir).collect()
    assert len(rows) == len(lags_by_index)
    for index, count, *quantiles, max_lag in rows:
        lags = lags_by_index[index]
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.floor((probability + 0.005) * count + 1))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_flags_all_known_keys_with_few_false_positives(spark, data_dir):
    known_keys = set(run_exact_query(data_dir, "FROM known"))
    exact_counts = Counter(
        run_exact_query(data_dir, "SELECT host_name, short_message FROM own_actions")
    )
    rows = estimates.known_key_screen(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*pair, count) for pair, count in exact_counts.items()
    )
    flagged_keys = {row[:2] for row in rows if row.maybe_known}
    assert known_keys & exact_counts.keys() <= flagged_keys
    assert len(flagged_keys - known_keys) <= max(
        5, 0.02 * len(exact_counts.keys() - known_keys)
    )


def test_review_sample_is_unbiased_and_deterministic(spark, data_dir):
    query = """
        SELECT index_name, seq, action_key, host_name, message,
            count(*) OVER (PARTITION BY action_key),
            row_number() OVER (PARTITION BY action_key ORDER BY index_name, seq)
        FROM (SELECT DISTINCT * FROM own WHERE message IS NOT NULL)
    """
    rank_by_row = {row[:-1]: row[-1] for row in run_exact_query(data_dir, query)}
    events_df = Snapshot(spark, data_dir).events()
    sample = actions.review_sample(events_df, "sa").collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row.action_key for row in sample) == {
        row[2]: min(5, row[5]) for row in rank_by_row
    }
    mean_relative_rank = sum(
        (rank_by_row[tuple(row)] - 0.5) / row.population for row in sample
    ) / len(sample)
    assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sample))
    assert to_multiset(
        actions.review_sample(events_df.repartition(7), "sa")
    ) == to_multiset(sample)
