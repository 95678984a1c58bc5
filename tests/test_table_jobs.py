from tests.support import (
    to_multiset,
    create_catalog_df,
    column,
    document,
    create_events_df,
    create_df,
    at_minute,
    read_text,
)
from trailsift.jobs import tables
from trailsift.stores.log_table import LogTable, select_quarantined_lines


def test_reloading_index_replaces_only_that_index(spark, tmp_path):
    def load_lines(*lines):
        loaded_df = tables.load_dump(
            create_df(spark, "export_lines", lines), str(tmp_path)
        )
        quarantined_df = select_quarantined_lines(
            LogTable(spark, f"{tmp_path}/logs").latest_lines()
        )
        return to_multiset(loaded_df.select("index_name", "seq")), to_multiset(
            quarantined_df
        )

    # The corrupt lines are synthetic test data.
    corrupt_lines = [("007", 2, "{cut"), ("8", 2, "5")]
    first_load = load_lines(
        ("007", 1, "{}"), ("8", 1, "{}"), ("9", 1, "{}"), *corrupt_lines
    )
    assert first_load == (
        to_multiset([("007", 1), ("8", 1), ("9", 1)]),
        to_multiset(corrupt_lines),
    )
    second_load = load_lines(("007", 3, "{}"), ("9", 1, " "))
    assert second_load == (
        to_multiset([("007", 3), ("8", 1)]),
        to_multiset([("8", 2, "5")]),
    )


def test_unreadable_pages_are_quarantined(spark, tmp_path):
    pages = [
        (1, "a", 1, '{"hits":{"hits":[{}]}}'),
        (1, "a", 2, None),
        (1, "a", 3, "{}"),
    ]
    assert (
        tables.load_pages(
            create_df(spark, "result_pages", pages * 2), str(tmp_path)
        ).count()
        == 1
    )
    assert column(spark.read.parquet(f"{tmp_path}/unreadable_pages"), "page_no") == [
        2,
        3,
    ]


def test_check_dump_records_only_valid_indices_without_duplicates(spark, tmp_path):
    # The corrupt line is synthetic test data.
    lines_df = create_df(
        spark, "export_lines", [("a", 1, "{}"), ("b", 1, "{"), ("c", 1, "")]
    )
    for _ in range(2):
        tables.check_dump(lines_df, str(tmp_path))
    assert sorted(read_text(tmp_path / "ledger").split()) == ["a", "c"]


def test_clean_documents_preserves_fields_and_is_idempotent(spark, tmp_path):
    duplicate = document(record_id=1, ingested_at=at_minute(9), index="007")
    original = document(
        record_id=1, ingested_at=at_minute(1), domain="corp", index="008"
    )
    without_record_id = [document(index="007"), document(index="007")]
    documents_df = create_df(
        spark, "winlog_docs", [duplicate, original, *without_record_id * 2]
    )
    cleaned_df = tables.clean_documents(documents_df, str(tmp_path))
    assert column(cleaned_df, "copies") == [2, 2, 2]
    deduplicated_df = cleaned_df.select(*documents_df.columns)
    assert to_multiset(deduplicated_df) == to_multiset(
        create_df(spark, "winlog_docs", [original, *without_record_id])
    )
    assert column(tables.clean_documents(deduplicated_df, str(tmp_path)), "copies") == [
        1,
        1,
        1,
    ]


def test_seen_keys_persist_across_runs(spark, tmp_path):
    def create_keys_df(*actions):
        rows = [("h1", action) for action in actions]
        return spark.createDataFrame(rows, "host_name string, short_message string")

    tables.update_seen_keys(
        create_keys_df("old"), create_keys_df("first"), str(tmp_path)
    )
    merged_df = tables.update_seen_keys(
        create_keys_df(), create_keys_df("first", "second"), str(tmp_path)
    )
    expected = [("old", True, False), ("first", True, True), ("second", False, True)]
    assert to_multiset(merged_df.drop("host_name")) == to_multiset(expected)

    tables.update_seen_keys(
        create_keys_df("old"), create_keys_df("second", "second"), str(tmp_path)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/seen_keys").select(
        "short_message", "run_no"
    )
    assert to_multiset(stored_df) == to_multiset(
        [("old", 1), ("first", 1), ("second", 2)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["seen_keys"]


def test_upsert_account_hosts_skips_already_merged_indices(spark, tmp_path):
    index_host_pairs = [("a", "x"), ("a", "y"), ("b", "y"), ("b", "z")]
    events_df = create_events_df(
        spark, [document(host=host, index=index) for index, host in index_host_pairs]
    )

    def upsert(source_df, *indices):
        result_df = tables.upsert_account_hosts(
            source_df, create_catalog_df(spark, *indices), str(tmp_path)
        )
        return sorted(
            result_df.select("host_name", "documents", "change_kind").collect()
        )

    upsert(events_df, "a")
    merged_rows = upsert(events_df.filter("index_name = 'b'"), "a", "b")
    assert merged_rows == [
        ("x", 1, "unchanged"),
        ("y", 2, "updated"),
        ("z", 1, "inserted"),
    ]
    assert upsert(events_df, "a", "b") == [
        (host, count, "unchanged") for host, count, _ in merged_rows
    ]
