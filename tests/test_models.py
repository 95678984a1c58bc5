"""Evaluate the ML models against held-out data, simple baselines and synthetic cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, to_date

from tests.support import (
    START_TIME,
    to_multiset,
    column,
    document,
    create_events_df,
    at_minute,
    run_sql,
)
from trailsift.models import event_codes, host_clusters, message_templates, unusual_days
from trailsift.models.volume_forecast import daily_volume_forecast
from trailsift.plans import models
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot


def run_exact_query(data_dir, query):
    return run_sql(data_dir, f"WITH {sql.EVENTS_CTE} {query}").fetchall()


def test_classifier_predicts_every_document_outside_training_set(spark, odd_dir):
    rows = models.event_code_classifier(spark, odd_dir).collect()
    query = f"""
        SELECT DISTINCT index_name, seq, event_id FROM flat WHERE message IS NOT NULL
            AND (event_id IS NULL OR ts IS NULL OR ts >= '{models.TRAINING_CUTOFF}')
    """
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_exact_query(odd_dir, query)
    )
    assert {row.predicted_id for row in rows} <= {1, 2, 3}


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    labeled_rows = (
        models.event_code_classifier(spark, sample_dir)
        .filter("event_id IS NOT NULL")
        .collect()
    )
    assert np.mean([row.event_id == row.predicted_id for row in labeled_rows]) >= 0.9


def test_saved_classifier_handles_english_and_russian(spark, tmp_path):
    code_by_text = {
        "Door 1 opened.": 1,
        "Дверь 2 открыта.": 1,
        "Disk wiped.": -2,
        "Диск стёрт.": -2,
    }
    train_df = create_events_df(
        spark, [document(text, event_id=code) for text, code in code_by_text.items()]
    )
    assert event_codes.classify_events(train_df, at_minute(1), str(tmp_path)).isEmpty()
    model = event_codes.load_model(spark, str(tmp_path))
    test_df = create_events_df(
        spark, [document("ДВЕРЬ 77 открыта"), document("Second disk wiped")]
    )
    assert [
        row.predicted_id for row in event_codes.predict(model, test_df).collect()
    ] == [1, -2]


def test_classifier_distinguishes_thousands_of_event_codes(spark):
    word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    labeled_df = spark.range(5_000).selectExpr(
        "int(id) AS event_id", f"{word_expr} || ' 7.' AS message"
    )
    predictions_df = event_codes.predict(event_codes.train(labeled_df), labeled_df)
    assert predictions_df.filter("predicted_id = event_id").count() == 5_000


def compute_centroid_distances(data_dir, rows):
    counts = Counter(run_exact_query(data_dir, "SELECT machine, event_id FROM flat"))
    counts = {key: count for key, count in counts.items() if None not in key}
    assert sorted(row.machine for row in rows) == sorted(
        {machine for machine, _ in counts}
    )
    codes = {code for _, code in counts}
    count_matrix = np.array(
        [[counts.get((row.machine, code), 0) for code in codes] for row in rows]
    )
    assert [row.documents for row in rows] == list(count_matrix.sum(axis=1))
    profiles = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    assignments = np.array([row.cluster_no for row in rows])
    centroids = {
        cluster: profiles[assignments == cluster].mean(axis=0)
        for cluster in set(assignments)
    }
    distances = {
        cluster: np.linalg.norm(profiles - centroid, axis=1)
        for cluster, centroid in centroids.items()
    }
    assigned_distances = np.array(
        [distances[cluster][n] for n, cluster in enumerate(assignments)]
    )
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    assert set(assignments) <= set(range(8))
    return (
        assigned_distances,
        np.min([*distances.values()], axis=0),
        ((profiles - profiles.mean(axis=0)) ** 2).sum(),
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    rows = models.host_behaviour_clusters(spark, data_dir).collect()
    assigned_distances, nearest_distances, total_sum_of_squares = (
        compute_centroid_distances(data_dir, rows)
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * total_sum_of_squares


def collect_host_clusters(spark, codes_by_host, **options):
    documents = [
        document(host=h, event_id=c)
        for h, codes in codes_by_host.items()
        for c in codes
    ]
    return host_clusters.host_behaviour_clusters(
        create_events_df(spark, documents), **options
    ).collect()


def test_clustering_handles_fewer_machines_than_clusters_with_many_codes(spark):
    rows = collect_host_clusters(spark, {f"m{n}": range(n, 57, 5) for n in range(5)})
    assert len({row.cluster_no for row in rows}) == 5 and {
        row.distance for row in rows
    } == {0}


def test_clustering_avoids_feature_collisions_with_thousands_of_codes(spark):
    # Pick two codes that would collide under feature hashing with 1,024 buckets.
    codes_df = spark.range(2_000).selectExpr(
        "id", "pmod(xxhash64(int(id)), 1024) AS slot"
    )
    buckets = codes_df.groupBy("slot").agg({"id": "collect_list"}).collect()
    first_code, second_code = next(codes for _, codes in buckets if len(codes) == 2)
    codes_by_host = {
        f"m{n}": [first_code if n % 2 else second_code] for n in range(20)
    } | {"all": range(2_000)}
    assert {
        row.distance for row in collect_host_clusters(spark, codes_by_host, clusters=3)
    } == {0}


def visits(data_dir, comparison_op):
    query = f"""
        SELECT DISTINCT user_name, machine FROM flat
        WHERE user_name IS NOT NULL AND machine IS NOT NULL
            AND ts {comparison_op} '{models.TRAINING_CUTOFF}'
    """
    return set(run_exact_query(data_dir, query))


def test_expected_hosts_recommends_up_to_five_unvisited_machines_per_account(
    spark, data_dir
):
    train_visits = visits(data_dir, "<")
    machines = {machine for _, machine in train_visits}
    recommendations = defaultdict(dict)
    for user, rank, machine in models.expected_hosts(spark, data_dir).collect():
        recommendations[user][machine] = rank
    for user in {user for user, _ in train_visits}:
        unvisited = {
            machine for machine in machines if (user, machine) not in train_visits
        }
        assert recommendations[user].keys() <= unvisited
        assert sorted(recommendations[user].values()) == [
            *range(1, min(5, len(unvisited)) + 1)
        ]


def test_expected_hosts_outperforms_popularity_baseline(spark, large_dir):
    train_visits = visits(large_dir, "<")
    test_visits = visits(large_dir, ">=")
    user_counts = Counter(machine for _, machine in train_visits)
    ranked_machines = sorted(
        user_counts, key=lambda machine: (-user_counts[machine], machine)
    )
    baseline = {
        (user, machine)
        for user in {user for user, _ in train_visits}
        for machine in [m for m in ranked_machines if (user, m) not in train_visits][:5]
    }
    recommendations = set(
        to_multiset(models.expected_hosts(spark, large_dir).drop("choice_no"))
    )
    assert len(recommendations & test_visits) > 1.5 * len(baseline & test_visits)


def test_forecast_outperforms_weekly_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(run_exact_query(sample_dir, "SELECT machine, ts::DATE FROM flat"))
    rows = models.daily_volume_forecast(spark, sample_dir).collect()
    assert all(actual == counts[machine, day] for machine, day, actual, _ in rows)
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    assert squared_error < sum(
        (actual - counts[m, day - timedelta(7)]) ** 2 for m, day, actual, _ in rows
    )


def test_forecast_covers_all_known_machines_without_data_leakage(spark, odd_dir):
    start_date = date(2024, 3, 25)
    events_df = Snapshot(spark, odd_dir).events()
    forecast = daily_volume_forecast(events_df, start_date).drop("documents").collect()
    query = f"SELECT DISTINCT machine FROM flat WHERE machine IS NOT NULL AND ts < '{start_date}'"
    known_machines = run_exact_query(odd_dir, query)
    assert to_multiset(row[:2] for row in forecast) == to_multiset(
        (machine, start_date + timedelta(day))
        for (machine,) in known_machines
        for day in range(7)
    )
    assert all(row.expected_documents >= 0 for row in forecast)
    history_df = events_df.filter(to_date("ts") < lit(start_date))
    assert to_multiset(
        daily_volume_forecast(history_df, start_date).drop("documents")
    ) == to_multiset(forecast)


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"message": "Log 9 wiped."}, "action: log # wiped"),
        ({"ts": START_TIME + timedelta(weeks=12, hours=-6)}, "hours: weekday 03-06"),
        ({"workstation": "STRANGER"}, "source: stranger"),
    ],
)
def test_injected_anomaly_scores_highest(spark, change, reason):
    def make_daily_docs(host, week, **overrides):
        ts = START_TIME + timedelta(weeks=week)
        defaults = {"message": "Backup 1 made.", "ts": ts, "workstation": "pc"}
        return [document(host=host, **defaults | overrides) for _ in range(10)]

    documents = [
        row
        for host in ("h1", "h2")
        for week in range(12)
        for row in make_daily_docs(host, week)
    ]
    events_df = create_events_df(spark, documents + make_daily_docs("h1", 12, **change))
    top, second = (
        unusual_days.unusual_host_days(events_df, "sa").orderBy(desc("score")).take(2)
    )
    assert (top.host_name, top.event_day, top.main_reason) == (
        "h1",
        date(2024, 5, 27),
        reason,
    )
    assert top.score > 10 * second.score


def test_every_host_day_has_an_anomaly_score(spark, data_dir):
    rows = models.unusual_host_days(spark, data_dir).collect()
    query = """
        SELECT host_name, ts::DATE, count(*) FROM own
        WHERE host_name IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    """
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_exact_query(data_dir, query)
    )
    assert all(0 <= row.score < np.inf for row in rows)


def test_templates_and_slot_values_reconstruct_every_message(spark, data_dir):
    def render_template(row):
        literals = row.template_text.split(message_templates.SLOT)
        return "".join(
            a + b for a, b in zip(literals, [*row.slot_values, ""], strict=True)
        )

    rows = models.learned_message_templates(spark, data_dir).collect()
    query = (
        "SELECT DISTINCT index_name, seq, message FROM flat WHERE message IS NOT NULL"
    )
    assert to_multiset(
        (row.index_name, row.seq, render_template(row)) for row in rows
    ) == to_multiset(run_exact_query(data_dir, query))


def test_templates_are_inferred_from_messages(spark):
    names = ["ann", "bob", "cy", "dee", "ed", "flo", "gus"]
    messages = [
        f"Copy {n} made by {names[n % 7]}\r\n\tPath:\tE:\\{n * n}" for n in range(40)
    ]
    messages += [f"{name} вошёл в систему" for name in names]
    messages += ["Door opened", "Door closed", "Odd <*> sign"] * 20
    templates_df = message_templates.learned_message_templates(
        create_events_df(spark, map(document, messages))
    )
    assert set(column(templates_df, "template_text")) == {
        "Copy <*> made by <*>\r\n\tPath:\t<*>",
        "<*> вошёл в систему",
        "Door opened",
        "Door closed",
        "Odd <*> sign",
    }


@pytest.mark.parametrize(("room", "travelling"), [(1_000, 120), (0, 360)])
def test_template_join_shuffles_only_lines_not_broadcast(
    spark, monkeypatch, room, travelling
):
    shuffled_counts = []
    original_join = message_templates.join_salted

    def join_spy(rows, lookup, keys, row_count):
        if keys == ["line"]:
            shuffled_counts.append(rows.count())
        return original_join(rows, lookup, keys, row_count)

    monkeypatch.setattr(message_templates, "join_salted", join_spy)
    monkeypatch.setattr(message_templates, "BROADCAST_BYTES", room, raising=False)
    documents = [document(f"Done.\n\tJob:\t{n}\nBye", seq=n) for n in range(60)]
    templates_df = message_templates.learned_message_templates(
        create_events_df(spark, documents * 2)
    )
    assert sorted(
        templates_df.select("seq", "template_text", "slot_values").collect()
    ) == [(n, "Done.\n\tJob:\t<*>\nBye", [str(n)]) for n in range(60)]
    assert shuffled_counts == [travelling]
