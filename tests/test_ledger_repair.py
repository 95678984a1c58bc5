"""Tests for reopening indices marked complete in the ledger whose actions were never reported."""

import pytest

from tests.support import (
    to_multiset,
    create_catalog_df,
    column,
    document,
    create_events_df,
    create_df,
    read_text,
)
from tests.test_replacement import RENAME_FAILURE_CASES, inject_rename_failure
from trailsift.cli import main
from trailsift.functions.search import is_account
from trailsift.jobs.audit import Audit, audit_actions, compact_report
from trailsift.jobs.repair import repair_ledger, verify_ledger
from trailsift.labels import REPORT_HEADERS
from trailsift.operators.extract import flatten
from trailsift.sources.documents import read_documents, write_documents

DOCUMENTS = [
    *[document("Reported. 1", index="whole")] * 2,
    document("Reported. 2", index="lost"),
    document("Lost.", index="lost"),
    document("Lost.", index="lost too"),
    document("Of another.", user="ann", index="quiet"),
    document("New.", index="pending"),
]
INITIAL_LEDGER_INDICES = ["gone", "lost", "lost too", "quiet", "whole"]
RETAINED_INDICES = ["gone", "quiet", "whole"]


@pytest.fixture
def events(spark):
    return create_events_df(spark, DOCUMENTS)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that creates a fresh Audit on each call to simulate a new process."""
    (tmp_path / "done.txt").write_text(
        "whole\n lost\r\n\nlost too\nquiet\ngone\nlost\n"
    )
    report_csv = f"{','.join(REPORT_HEADERS)}\nh1,ann,elsewhere,Reported,Reported.\n"
    (tmp_path / "old.csv").write_text(report_csv, "utf-8")
    return lambda: Audit(
        spark, f"{tmp_path}/out", f"{tmp_path}/old.csv", f"{tmp_path}/done.txt"
    )


def get_completed_indices(audit):
    return sorted({*column(audit.ledger.entries(), "index_name")})


def test_repair_reopens_only_unreported_indices_and_is_idempotent(
    opened, events, tmp_path
):
    original_ledger = (tmp_path / "done.txt").read_bytes()
    original_report = to_multiset(opened().report.rows())
    expected = [
        ("gone", "unverifiable", 0, 0),
        ("quiet", "confirmed", 0, 0),
        ("whole", "confirmed", 1, 0),
        ("lost", "reopened", 2, 1),
        ("lost too", "reopened", 1, 1),
    ]
    assert to_multiset(
        verify_ledger(opened(), events, is_account("sa"))
    ) == to_multiset(expected)
    assert get_completed_indices(opened()) == INITIAL_LEDGER_INDICES

    assert to_multiset(
        repair_ledger(opened(), events, is_account("sa"))
    ) == to_multiset(expected)
    assert (
        sorted(read_text(tmp_path / "out" / "ledger").splitlines()) == RETAINED_INDICES
    )
    assert to_multiset(
        repair_ledger(opened(), events, is_account("sa"))
    ) == to_multiset(expected[:3])
    assert get_completed_indices(opened()) == RETAINED_INDICES
    assert (tmp_path / "done.txt").read_bytes() == original_ledger
    assert to_multiset(opened().report.rows()) == original_report


def test_audits_and_repairs_can_be_interleaved(spark, opened, events):
    def run_audit(events_df):
        catalog_df = create_catalog_df(spark, *INITIAL_LEDGER_INDICES, "pending")
        return column(
            audit_actions(opened(), events_df, catalog_df, is_account("sa")), "message"
        )

    assert run_audit(events) == ["New."]
    with_late_event_df = events.union(
        create_events_df(spark, [document("Late.", index="pending")])
    )
    repair_ledger(opened(), with_late_event_df, is_account("sa"))
    opened().settle_ledger()
    assert get_completed_indices(opened()) == RETAINED_INDICES
    compact_report(opened())
    assert run_audit(with_late_event_df) == ["Late.", "Lost."]
    assert "reopened" not in column(
        repair_ledger(opened(), with_late_event_df, is_account("sa")), "index_status"
    )
    assert get_completed_indices(opened()) == sorted(
        [*INITIAL_LEDGER_INDICES, "pending"]
    )


def test_reopens_earlier_ledger_entries_by_name(opened, tmp_path):
    command = f"reopen-indices --earlier-ledger {tmp_path}/done.txt --output {tmp_path}/out".split()
    with pytest.raises(SystemExit, match="does not have Lost"):
        main([*command, "--index", "Lost", "whole"])
    main([*command, "--index", "lost", "lost too"])
    assert get_completed_indices(opened()) == RETAINED_INDICES


@RENAME_FAILURE_CASES
def test_ledger_replacement_is_atomic_when_interrupted(
    spark, opened, events, monkeypatch, number, for_good
):
    opened().ledger.record(create_catalog_df(spark, "whole"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failure(patch, "ledger", number, for_good)
        repair_ledger(opened(), events, is_account("sa"))
    assert get_completed_indices(opened()) == (
        RETAINED_INDICES if number == 2 else INITIAL_LEDGER_INDICES
    )


def test_verify_prunes_partitions_not_in_ledger(spark, opened, tmp_path):
    write_documents(create_df(spark, "winlog_docs", DOCUMENTS), f"{tmp_path}/logs")
    # This deliberately corrupt file would make any read of the partition fail.
    (tmp_path / "logs" / "index_name=pending" / "unreadable.parquet").write_text(
        "not Parquet"
    )
    events_df = flatten(read_documents(spark, f"{tmp_path}/logs"))
    findings_df = verify_ledger(opened(), events_df, is_account("sa"))
    assert column(findings_df, "index_name") == INITIAL_LEDGER_INDICES


@pytest.mark.parametrize("name", ["done.txt", "old.csv"])
def test_unreadable_history_raises_without_writing_ledger(
    opened, events, tmp_path, name
):
    # The file is deliberately written with the wrong encoding.
    (tmp_path / name).write_text("whole\n", "utf-16")
    with pytest.raises(Exception, match=name):
        repair_ledger(opened(), events, is_account("sa"))
    assert not (tmp_path / "out" / "ledger").exists()
