"""Forensics tests with hand-computed results.

All names, addresses, tickets and secrets are synthetic test data.
"""

import hashlib
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    to_multiset,
    document,
    create_events_df,
    at_minute,
    list_part_files,
    read_csv,
)
from trailsift.analytics import forensics
from trailsift.functions.times import ONE_MICROSECOND, timestamp_literal
from trailsift.jobs import reports, sharing
from trailsift.operators import aliases


def ticketed(seq, minute, ticket="0xA", label="Ticket", **fields):
    message = f"Step.\r\n\t{label}:\t{ticket}\r\n\tTicket:\t{ticket}0"
    return document(message, **{"seq": seq, "ts": at_minute(minute), **fields})


def test_joins_document_to_latest_sign_in_with_same_ticket(spark):
    cases = [
        (ticketed(1, -1), "0xA", None, None),
        (ticketed(2, 0, workstation="PC1.corp"), "0xA", 0, "pc1"),
        (ticketed(3, 0, workstation="pc2"), "0xA", 0, "pc1"),
        (ticketed(4, 1, workstation="pc3", outcome="failure"), "0xA", 0, "pc1"),
        (ticketed(5, 500_000, label="Талон", host="H1.corp"), "0xA", 0, "pc1"),
        (ticketed(6, 600_000, workstation="-"), "0xA", 600_000, "h1"),
        (ticketed(7, 1, "0xa"), "0xa", None, None),
        (ticketed(8, 1, host="h2"), "0xA", None, None),
        (ticketed(9, 1, host="-", workstation="pc1"), "0xA", None, None),
        (ticketed(10, 1, "none", workstation="pc1"), None, None, None),
        (ticketed(11, 1, ts=None, workstation="pc1"), "0xA", None, None),
    ]
    documents = [case[0] for case in cases] * 2 + [
        ticketed(12, 1, user="ann", workstation="pc4")
    ]
    trail_df = forensics.sign_in_trail(create_events_df(spark, documents), "sa")
    assert sorted(
        trail_df.select("seq", "ticket", "sign_in_ts", "origin").collect()
    ) == [
        (row["seq"], ticket, None if minute is None else at_minute(minute), origin)
        for row, ticket, minute, origin in cases
    ]


def test_skewed_ticket_is_split_across_tasks(spark, many_partitions):
    events_df = spark.range(30_000).selectExpr(
        *("'a' AS index_name", "id AS seq", "'sa' AS user_name", "'h1' AS host_name"),
        "'success' AS outcome",
        "if(id % 9000 = 0, 'pc' || id, NULL) AS workstation",
        r"'\tTicket:\t0x' || if(id % 3 = 0, 0, id) AS message",
    )
    events_df = events_df.withColumn(
        "ts", timestamp_literal(at_minute(0)) + lit(ONE_MICROSECOND) * col("seq")
    )
    trail_df = forensics.sign_in_trail(events_df, "sa")
    partition_sizes = [
        spark.read.parquet(file).count()
        for file in trail_df.inputFiles()
        if "slices" in file
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000
    has_expected_origin = (
        "origin <=> if(seq % 3 = 0, 'pc' || (seq div 9000 * 9000), NULL)"
    )
    assert trail_df.filter(has_expected_origin).count() == 30_000


def ahead(host, clock_offset, user="ann", **fields):
    ingested_at = fields.pop("ingested_at", at_minute(0))
    return document(
        host=host,
        user=user,
        ts=ingested_at + clock_offset,
        ingested_at=ingested_at,
        **fields,
    )


def test_clock_shift_is_rounded_lower_median_of_distinct_documents(spark):
    hour = timedelta(hours=1)
    documents = [
        *(ahead("Even.corp", hour * n) for n in (1, 2, 3, 4)),
        ahead("half", hour / 2),
        ahead("under", hour / 2 - ONE_MICROSECOND),
        *(ahead("slow", hour * n) for n in (-3, -3, 3)),
        *[ahead("copied", 5 * hour)] * 9,
        ahead("copied", hour),
        ahead("-", 3 * hour),
    ]
    shifts_df = forensics.clock_shifts(create_events_df(spark, documents))
    assert dict(shifts_df.collect()) == {"even": 2, "half": 1, "copied": 1}


def test_timeline_deduplicates_events_and_sorts_by_corrected_time(
    spark, tmp_path, many_partitions
):
    clock_offset = timedelta(hours=3)
    documents = [
        document("Seventh", "a", ts=None),
        ahead("fast", clock_offset, "sa", message="First. Sent twice", record_id=9),
        ahead("FAST.corp", clock_offset, "sa", message="Resent", record_id=9),
        document("Fifth", None, ts=at_minute(1)),
        *[document("Third", "a", ts=at_minute(1))] * 2,
        document("Fourth", "a", ts=at_minute(1)),
        document("Second", "a", ts=at_minute(1), record_id=5),
        document("Sixth", "fast", ts=None, ingested_at=at_minute(2)),
    ]
    for _ in range(2):
        timeline_df = reports.write_timeline(
            create_events_df(spark, documents), "sa", str(tmp_path)
        )
    assert min(timeline_df.collect())[:6] == (
        1,
        at_minute(0),
        "fast",
        "First",
        at_minute(180),
        3,
    )
    tables = [*map(read_csv, list_part_files(tmp_path / "timeline"))]
    assert len(tables) > 1 and all(table[0] == timeline_df.columns for table in tables)
    expected_actions = "First Second Third Fourth Fifth Sixth Seventh".split()
    written_rows = [(int(row[0]), row[3]) for table in tables for row in table[1:]]
    assert written_rows == [*enumerate(expected_actions, 1)]


def test_detects_log_wipe_when_record_id_drops_to_half_or_less(spark, many_partitions):
    records = [(0, 100), (1, 50), (1, 400), (2, 26), (3, 0), (4, 2**62), (5, 1)]
    documents = [
        document(user=None, ts=at_minute(minute), record_id=n) for minute, n in records
    ]
    documents += [
        document(text, "H1.corp", ts=at_minute(5))
        for text in ("Looked.", "Cleared. All")
    ]
    documents += [
        document("Afterwards.", ts=at_minute(6)),
        document(host="h2", record_id=1),
    ]
    assert sorted(
        forensics.log_wipes(create_events_df(spark, documents * 2), "sa").collect()
    ) == [
        ("h1", at_minute(1), 50, at_minute(0), 100, None, None),
        ("h1", at_minute(5), 1, at_minute(4), 2**62, at_minute(5), "Cleared"),
    ]


SECRET = "made-up secret"


def alias(word):
    return "x" + hashlib.sha256(f"{SECRET}:{word}".encode()).hexdigest()[:16]


def test_aliases_are_consistent_across_rows_and_columns(spark, tmp_path):
    message = "ANN met sa on Web-1, not web-12, at 192.0.2.1:80 (1.2.3).\r\n\tЛогин:\tБоб\tlogin:\tjo"
    documents = [
        document(message, "web-1.Corp", "CORP\\sa", seq=1, domain="", workstation="-"),
        document("боб", None, "Ann", seq=2, domain="SA"),
        document(None, "198.51.100.7", None, seq=3),
    ]
    words = ["ann", "web-1", "192.0.2.1", "боб", "corp", "198.51.100.7"]
    ann, web, peer, bob, corp, address = map(alias, words)
    expected_prefix = (
        f"{ann} met sa on {web}, not web-12, at {peer}:80 (1.2.3).\r\n\tЛогин:\t{bob}"
    )
    output_dirs = f"{tmp_path}/shared", f"{tmp_path}/shared-not"
    for secret in ("an earlier one", SECRET):
        export_df = sharing.pseudonymise(
            create_events_df(spark, documents * 2), "sa", secret, *output_dirs
        )
    assert [row[-5:] for row in sorted(export_df.collect())] == [
        (f"{web}.{corp}", f"{corp}\\sa", "", "-", f"{expected_prefix}\tlogin:\tjo"),
        (None, ann, "SA", None, bob),
        (address, None, None, None, None),
    ]
    aliases_df = spark.read.parquet(f"{output_dirs[1]}/aliases")
    assert to_multiset(aliases_df) == to_multiset((word, alias(word)) for word in words)
    assert [file.parent.name for file in list_part_files(output_dirs[0])] == [
        "index_name=idx-a"
    ]


def test_duplicate_lines_are_scanned_for_names_once(spark, tmp_path, monkeypatch):
    scanned_row_counts = []
    original_screen = aliases.screen

    def screen_spy(df, keys_df, flag):
        if keys_df.columns == ["word"]:
            scanned_row_counts.append(df.count())
        return original_screen(df, keys_df, flag)

    monkeypatch.setattr(aliases, "screen", screen_spy)
    template = "Door opened.\r\n\n\tLogin:\t{0}\n\tLogin:\t{0}\n"
    events_df = create_events_df(
        spark, [document(template.format("Ann"), seq=n) for n in range(50)] * 2
    )
    export_df = sharing.pseudonymise(
        events_df, "sa", SECRET, f"{tmp_path}/a", f"{tmp_path}/b"
    )
    assert [row.message for row in export_df.collect()] == [
        template.format(alias("ann"))
    ] * 50
    assert scanned_row_counts == [4]


@pytest.mark.parametrize(
    ("secret", "private"), [(SECRET, "a"), (SECRET, "b/../a/c"), ("", "b")]
)
def test_rejects_export_that_would_leak_alias_mapping(spark, tmp_path, secret, private):
    output_dirs = f"{tmp_path}/a", f"{tmp_path}/{private}"
    with pytest.raises(ValueError, match="aliases"):
        sharing.pseudonymise(create_events_df(spark, []), "sa", secret, *output_dirs)
    assert not any(tmp_path.iterdir())
