"""Boundary tests with hand-computed results for rows at and just past each analysis threshold."""

import json
from datetime import timedelta

import pytest

from tests.support import START_TIME, to_multiset, document, at_minute, write_snapshot
from trailsift.labels import UNKNOWN
from trailsift.plans import accounts, actions, activity, hosts, quality, sign_ins

ONE_MICROSECOND = timedelta(microseconds=1)


def at_day(days):
    return START_TIME + timedelta(days=days)


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_result(plan, documents, expected, **tables):
        result = plan(spark, write_snapshot(tmp_path, winlog_docs=documents, **tables))
        assert to_multiset(result) == to_multiset(expected)

    return assert_plan_result


def test_concurrent_hosts_window_includes_ten_minute_boundary(check):
    events = [
        ("on", "a", at_minute(0)),
        ("on", "A.corp", at_minute(5)),
        ("on", "b", at_minute(10)),
        ("on", "c", at_minute(20)),
        ("beyond", "a", at_minute(0)),
        ("beyond", "-", at_minute(1)),
        ("beyond", "b", at_minute(10) + ONE_MICROSECOND),
    ]
    documents = [document(user=user, host=host, ts=ts) for user, host, ts in events]
    check(accounts.concurrent_hosts, documents, [("on", 2, at_minute(10), 3)])


def test_event_is_attributed_to_latest_account_within_one_hour(check):
    timestamps = [
        START_TIME - ONE_MICROSECOND,
        START_TIME,
        at_minute(60),
        at_minute(60) + ONE_MICROSECOND,
        None,
    ]
    shared_account_docs = [
        document(seq=-seq, ts=ts) for seq, ts in enumerate(timestamps)
    ]
    other_user_docs = [
        document(user="bob"),
        document(user="Zoe"),
        document(user="-", ts=at_minute(9)),
    ]
    attributions = [
        (None, None),
        ("Zoe", START_TIME),
        ("Zoe", START_TIME),
        (None, None),
        (None, None),
    ]
    expected = [
        ("idx-a", -seq, "h1", ts, *attributions[seq])
        for seq, ts in enumerate(timestamps)
    ]
    check(
        accounts.shared_account_attribution,
        [*shared_account_docs, shared_account_docs[1], *other_user_docs],
        expected,
    )


def test_action_context_spans_five_minutes_before_and_after(check):
    documents = [
        document("Opened. 1"),
        document("Opened. 2", ts=at_minute(4)),
        document("Alone.", host="h2"),
        *[document(user="bob", ts=at_minute(-5), outcome="failure")] * 2,
        *[document(user="ann", ts=at_minute(5))] * 2,
        document(user="bob", ts=at_minute(-5) - ONE_MICROSECOND),
        document(user="eve", ts=at_minute(5) + ONE_MICROSECOND),
    ]
    expected = [
        ("h1", "Opened", START_TIME, 4, 2, 2, "ann"),
        ("h2", "Alone", START_TIME, 0, 0, 0, None),
    ]
    check(actions.new_action_context, documents, expected)


def test_volume_spike_requires_twenty_documents_and_over_five_times_baseline(check):
    counts_by_host = {
        "too-early": {0: 1, 13: 30},
        "too-few": {14: 19},
        "from-nothing": {0: 99, 15: 20},
        "five-times": {0: 56, 14: 20},
        "just-over": {0: 55, 14: 20},
    }
    documents = [
        document(host=host, ts=at_day(day))
        for host, daily_counts in counts_by_host.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    expected = [
        ("sa", "from-nothing", at_day(15).date(), 20, 0.0),
        ("sa", "just-over", at_day(14).date(), 20, 55 / 14),
    ]
    check(activity.volume_spikes, documents, expected)


def test_record_gaps_are_detected_between_adjacent_ids_per_machine(check):
    ids_by_host = {"a": [1, 4, 4, 9, None], "A.corp": [2], "b": [3], "": [5, 7]}
    documents = [
        document(host=host, record_id=n)
        for host, ids in ids_by_host.items()
        for n in ids
    ]
    check(quality.record_gaps, documents, [("a", 2, 4, 1), ("a", 4, 9, 4)])


def test_session_ends_after_more_than_thirty_minutes_of_inactivity(check):
    after_timeout = at_minute(90) + ONE_MICROSECOND
    events = [
        ("B. 1", START_TIME),
        ("A. 1", START_TIME),
        ("B. 2", at_minute(30)),
        ("b", at_minute(60)),
    ]
    documents = [
        document(message, ts=ts) for message, ts in [*events, (None, after_timeout)]
    ]
    sessions = [
        (START_TIME, at_minute(60), 5, 3, "B", "b"),
        (after_timeout, after_timeout, 1, 1, "", ""),
    ]
    expected = [("sa", "h1", *session) for session in sessions]
    check(activity.activity_sessions, [*documents, documents[1]], expected)


def test_transitions_link_actions_up_to_thirty_minutes_apart(check):
    events = [
        ("A.", START_TIME),
        ("a", at_minute(30)),
        ("B.", at_minute(30)),
        ("C.", at_minute(60) + ONE_MICROSECOND),
    ]
    documents = [document(message, ts=ts) for message, ts in events]
    documents += [documents[0], document("A.", "h2"), document("b.", "h2")]
    check(
        actions.action_transitions,
        documents,
        [("a", "a", 1, 1, 1 / 3), ("a", "b", 2, 2, 2 / 3)],
    )


def test_scan_is_complete_only_if_all_checks_pass(check):
    def make_page(num_hits, total=2):
        return json.dumps(
            {"hits": {"total": {"value": total}, "hits": [{}] * num_hits}}
        )

    scans = {
        1: {1: make_page(2), 2: make_page(0)},
        2: {1: make_page(1), 2: make_page(0)},
        3: {1: make_page(2), 3: make_page(0)},
        4: {1: make_page(2)},
        5: {1: None, 2: make_page(2, total="2"), 3: make_page(0)},
    }
    pages = [
        (scan_id, "a", *page)
        for scan_id, bodies in scans.items()
        for page in bodies.items()
    ]
    expected = [
        (1, "a", 2, 0, 0, 2, 2, True, True),
        (2, "a", 2, 0, 0, 2, 1, True, False),
        (3, "a", 2, 0, 1, 2, 2, True, False),
        (4, "a", 1, 0, 0, 2, 2, False, False),
        (5, "a", 3, 1, 0, None, 2, True, False),
    ]
    check(quality.scan_completeness, [], expected, result_pages=[*pages, pages[0]])


def test_host_is_silent_after_more_than_seven_days(check):
    documents = [
        document(host="now", user="ann", ts=at_day(7)),
        document(host="on"),
        document(host="Beyond.corp", ts=START_TIME - ONE_MICROSECOND),
        document(host="used-by-others", ts=at_day(-9)),
        document(host="used-by-others", user="ann"),
        document(host="unwatched", user="ann", ts=at_day(-9)),
    ]
    expected = [("beyond", START_TIME - ONE_MICROSECOND, 7), ("gone", None, None)]
    check(
        hosts.silent_hosts,
        documents,
        expected,
        prior_report=[("GONE.corp",), (UNKNOWN,)],
    )


def test_message_fields_are_assigned_to_nearest_preceding_heading(check):
    lines = [
        "Done.",
        "\tEarly:\t1\r",
        " Task: \r",
        "\tPath:\tC:\\a",
        "\tplain",
        "A: b",
        "\tNone:",
    ]
    fields = [
        (2, None, "Early", "1"),
        (4, "Task", "Path", "C:\\a"),
        (7, "Task", "None", ""),
    ]
    duplicate_docs = [document("\n".join(lines), seq=0)] * 2
    check(
        actions.message_fields,
        duplicate_docs,
        [("idx-a", 0, *field) for field in fields],
    )


def test_account_origins_count_only_remote_sign_ins(check):
    documents = [
        document(host="a", workstation="PC.corp"),
        document(host="a", workstation="pc", outcome="failure", ts=at_minute(1)),
        document(host="b", workstation="pc", outcome="failure", ts=at_minute(2)),
        document(host="pc.corp", workstation="pc", ts=at_minute(3)),
        document(host="a", workstation="-"),
        document(host="a", workstation="other", user="ann"),
    ]
    check(
        sign_ins.account_origins,
        documents,
        [("pc", 1, 2, 2, 1, START_TIME, at_minute(2))],
    )
