"""Tests for the on-disk output of audit jobs across repeated, interrupted and failed runs."""

import json

import pytest
from pyspark.sql.functions import col

from tests.support import (
    to_multiset,
    create_catalog_df,
    column,
    document,
    create_events_df,
    create_df,
    at_minute,
    list_part_files,
    read_csv,
    read_text,
)
from trailsift.functions.search import is_account
from trailsift.jobs import audit, rules
from trailsift.jobs.audit import Audit
from trailsift.labels import REPORT_HEADERS
from trailsift.sources.exports import write_numbered_dump
from trailsift.sources.snapshot import Snapshot
from trailsift.stores import files
from trailsift.stores.report import write_report_csv
from trailsift.stores.scratch import scratch_path

JOBS = {
    "once_ever": audit.audit_actions,
    "per_index": audit.audit_per_index,
    "debut": lambda *args: audit.audit_actions(*args, rules.whole_debut),
    "catalog": audit.catalog_actions,
}


@pytest.fixture
def events(spark):
    return create_events_df(
        spark,
        [
            document("Opened. 1"),
            document("Opened. 2"),
            document("Opened. 3", index="idx-b"),
            document("OPENED. 4", "h2", index="idx-b"),
            document("NA", index="idx-b"),
            document("Other.", user="ann", index="idx-c"),
        ],
    )


@pytest.fixture
def run(spark, events, tmp_path):
    def run_job(
        job="once_ever", indices=("idx-a", "idx-b", "idx-c", "idx-empty"), **options
    ):
        state = Audit(spark, str(tmp_path), **options)
        catalog = create_catalog_df(spark, *indices)
        return column(JOBS[job](state, events, catalog, is_account("sa")), "message")

    return run_job


def fail_before_publish(monkeypatch, folder):
    """Patch ``files.rename`` so the job fails just before publishing to the given folder."""
    original_rename = files.rename

    def failing_rename(spark, source, target):
        if f"/{folder}/" in f"{target}/":
            raise InterruptedError
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", failing_rename)


def read_reported_messages(folder):
    tables = list(map(read_csv, list_part_files(folder / "report")))
    assert all(table[0] == list(REPORT_HEADERS) for table in tables)
    return sorted(row[-1] for table in tables for row in table[1:])


def ledger_lines(folder):
    return sorted(read_text(folder / "ledger").splitlines())


@pytest.mark.parametrize("stop", ["report", "ledger"])
@pytest.mark.parametrize(
    ("job", "messages"),
    [
        ("once_ever", ["NA", "OPENED. 4", "Opened. 1"]),
        ("per_index", ["NA", "OPENED. 4", "Opened. 1", "Opened. 3"]),
        ("debut", ["NA", "OPENED. 4", "Opened. 1", "Opened. 2"]),
        ("catalog", ["NA", "Opened. 1"]),
    ],
)
def test_restart_writes_rows_exactly_once(
    run, tmp_path, monkeypatch, job, messages, stop
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch, stop)
        run(job)
    assert ledger_lines(tmp_path) == []
    run(job)
    assert read_reported_messages(tmp_path) == messages
    assert ledger_lines(tmp_path) == ["idx-a", "idx-b", "idx-c", "idx-empty"]

    written_paths = sorted(tmp_path.rglob("*"))
    assert run(job) == []
    assert sorted(tmp_path.rglob("*")) == written_paths


@pytest.mark.parametrize("job", ["once_ever", "per_index", "debut"])
def test_incremental_run_skips_already_reported_actions(run, job):
    run(job, ["idx-a"])
    assert run(job) == ["NA", "OPENED. 4"]


@pytest.mark.parametrize("job", ["once_ever", "debut"])
def test_incremental_runs_over_ascending_indices_match_single_run(
    spark, odd_dir, tmp_path, job
):
    snapshot = Snapshot(spark, odd_dir)

    def build_report(name, *catalogs):
        state = Audit(spark, f"{tmp_path}/{name}")
        for catalog in catalogs:
            JOBS[job](state, snapshot.events(), catalog, is_account("sa"))
        return to_multiset(state.report.rows())

    first_half = snapshot.catalog().filter("index_name < 'done'")
    assert build_report("two", first_half, snapshot.catalog()) == build_report(
        "one", snapshot.catalog()
    )


@pytest.mark.parametrize("job", ["once_ever", "per_index", "debut"])
def test_incremental_run_does_not_read_previous_csv_files(run, tmp_path, job):
    run(job, ["idx-a"])
    for file in list_part_files(tmp_path / "report"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_text("not the report")
    assert run(job) == ["NA", "OPENED. 4"]


def test_falls_back_to_csv_when_previous_run_has_no_stored_keys(spark, run, tmp_path):
    prior_report_df = create_df(
        spark, "prior_report", [("h1", "sa", "idx-0", "Opened", "Opened.")]
    )
    write_report_csv(prior_report_df, f"{tmp_path}/report/run_no=000001")
    assert run() == ["NA", "OPENED. 4"]


def test_audit_resumes_from_external_ledger_and_report(run, tmp_path):
    ledger = tmp_path / "done.txt"
    report = tmp_path / "old.csv"
    ledger.write_bytes(b"\n  idx-a \r\nidx-gone\n")
    report.write_bytes(
        f"{','.join(REPORT_HEADERS)}\r\nh1,sa,idx-gone,NA,NA\r\n".encode()
    )
    original_contents = ledger.read_bytes(), report.read_bytes()
    assert run(earlier_ledger=str(ledger), earlier_report=str(report)) == [
        "OPENED. 4",
        "Opened. 3",
    ]
    assert (ledger.read_bytes(), report.read_bytes()) == original_contents


def test_missing_history_is_treated_as_empty(run, tmp_path):
    assert (
        len(
            run(
                earlier_ledger=f"{tmp_path}/no.txt", earlier_report=f"{tmp_path}/no.csv"
            )
        )
        == 3
    )


HEADER_LINE = f"{','.join(REPORT_HEADERS)}\n".encode()
CSV_WITH_UNCLOSED_QUOTE = b'h1,sa,idx-0,"Cut off\n' + b"h2,sa,idx-0,Lost,Lost.\n" * 100


# All of these unreadable files are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "content"),
    [
        ("earlier_report", b"a,b,c,d,e\n1,2,3,4,5\n"),
        ("earlier_report", b"\x00\xff not a table"),
        ("earlier_report", HEADER_LINE + CSV_WITH_UNCLOSED_QUOTE),
        ("earlier_report", HEADER_LINE + CSV_WITH_UNCLOSED_QUOTE * 2),
        ("earlier_report", HEADER_LINE + "h1,sa,idx-0,Вход,Вход.\n".encode("cp1251")),
        ("earlier_ledger", "idx-a\n".encode("utf-16")),
        ("earlier_ledger", "idx-a\n".encode("utf-16-le")),
    ],
    ids=[
        "header",
        "binary",
        "quote",
        "two quotes",
        "code page",
        "utf-16",
        "unmarked utf-16",
    ],
)
def test_unreadable_history_raises(run, tmp_path, kind, content):
    (tmp_path / "old.csv").write_bytes(content)
    for sheet in (None, "Data"):
        with pytest.raises(Exception, match="old.csv"):
            run(**{kind: f"{tmp_path}/old.csv"}, sheet=sheet)
    assert list_part_files(tmp_path) == []


def test_inherited_report_is_reparsed_only_when_changed(spark, tmp_path):
    def count_copies_and_rows():
        report_df = Audit(spark, f"{tmp_path}/out", f"{tmp_path}/old.csv").report.rows()
        assert not any(name.endswith(".csv") for name in report_df.inputFiles())
        return (
            len([*(tmp_path / "out" / "report" / "_inherited").iterdir()]),
            report_df.count(),
        )

    (tmp_path / "old.csv").write_bytes(HEADER_LINE + b"h1\n")
    assert count_copies_and_rows() == count_copies_and_rows() == (1, 1)
    (tmp_path / "old.csv").write_bytes(HEADER_LINE + b"h1\nh2\n")
    assert count_copies_and_rows() == (2, 2)


def test_sheet_is_initialized_with_header(run, tmp_path):
    assert run("debut", [], sheet="Data") == []
    (header_file,) = list_part_files(tmp_path / "sheet=Data")
    assert read_csv(header_file) == [list(REPORT_HEADERS)]
    run("debut", sheet="Data")
    run("debut", sheet="Data")
    assert len(read_reported_messages(tmp_path / "sheet=Data")) == 4


def test_counts_matches_per_pending_index(spark, run, tmp_path):
    run("per_index")
    counts_df = spark.read.parquet(f"{tmp_path}/match_counts").select(
        "index_name", "matches"
    )
    assert dict(counts_df.collect()) == {
        "idx-a": 2,
        "idx-b": 3,
        "idx-c": 0,
        "idx-empty": 0,
    }


def test_catalog_actions_quarantines_incomplete_documents(spark, tmp_path):
    events = create_events_df(
        spark, [document(None, None), document(host=None), document("", "")]
    )
    job = Audit(spark, str(tmp_path))
    appended_df = audit.catalog_actions(
        job, events, create_catalog_df(spark, "idx-a"), is_account("sa")
    )
    assert to_multiset(appended_df) == to_multiset([("", "sa", "idx-a", "", "")])
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert column(rejects_df, "missing_fields") == ["host.name", "host.name,message"]


# The corrupt line and corrupt page below are synthetic test data.
def source(message):
    return {"message": message, "winlog": {"event_data": {"SubjectUserName": "sa"}}}


def audit_dump(job, spark, damaged):
    lines = [(index, 1, json.dumps(source(index))) for index in ("good", "bad")]
    lines += [("quiet", 1, "{}"), ("bad", 2, "{" if damaged else "{}")]
    dump = write_numbered_dump(
        create_df(spark, "export_lines", lines), scratch_path(spark, "dump")
    )
    return audit.audit_dump(job, dump, is_account("sa"))


def audit_pages(job, spark, damaged):
    def make_body(*messages):
        return json.dumps(
            {"hits": {"hits": [{"_source": source(text)} for text in messages]}}
        )

    pages = [
        (1, "good", 1, make_body("good")),
        (2, "quiet", 1, make_body()),
        (3, "bad", 1, make_body("bad")),
    ]
    pages.append((3, "bad", 2, None if damaged else make_body()))
    return audit.audit_pages(job, create_df(spark, "result_pages", pages))


@pytest.mark.parametrize("job", [audit_dump, audit_pages])
def test_corrupt_index_is_retried_without_blocking_others(spark, tmp_path, job):
    assert column(job(Audit(spark, str(tmp_path)), spark, damaged=True), "message") == [
        "good"
    ]
    assert ledger_lines(tmp_path) == ["good", "quiet"]
    status_df = spark.read.parquet(f"{tmp_path}/index_status")
    assert column(status_df.filter(col("index_status") == "failed"), "index_name") == [
        "bad"
    ]

    assert column(
        job(Audit(spark, str(tmp_path)), spark, damaged=False), "message"
    ) == ["bad"]
    assert ledger_lines(tmp_path) == ["bad", "good", "quiet"]


@pytest.mark.parametrize("stop", ["report", "index_status", "ledger"])
def test_status_is_committed_atomically_with_report_rows(
    spark, tmp_path, monkeypatch, stop
):
    def read_status():
        return sorted(Audit(spark, str(tmp_path)).status().collect())

    error_message = "corrupt lines: 1; the first, line 2, is not one JSON object"
    first_run_status = [
        ("bad", "failed", 0, 0, 1, error_message, 1),
        ("good", "done", 1, 1, 0, None, 1),
    ]
    first_run_status.append(("quiet", "done", 0, 0, 0, None, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch, stop)
        audit_dump(Audit(spark, str(tmp_path)), spark, damaged=True)
    assert read_status() == ([] if stop == "report" else first_run_status)
    if stop != "report":
        assert Audit(spark, str(tmp_path)).failures().collect() == [
            ("bad", error_message)
        ]
        audit_dump(Audit(spark, str(tmp_path)), spark, damaged=False)
        assert read_status() == [("bad", "done", 1, 1, 0, None, 2), *first_run_status]
        assert spark.read.parquet(f"{tmp_path}/index_status").count() == 4


def test_backfill_recovers_late_actions_once(spark, run, events, tmp_path):
    run()
    ledger_before = ledger_lines(tmp_path)
    late_docs = [
        document(text, ingested_at=at_minute(5))
        for text in ("Opened. 5", "Late. 1", "Late. 2")
    ]
    events = events.union(create_events_df(spark, late_docs))
    for expected in (["Late. 1"], []):
        job = Audit(spark, str(tmp_path))
        backfilled_df = audit.backfill_late_documents(
            job, events, is_account("sa"), at_minute(5)
        )
        assert column(backfilled_df, "message") == expected
    assert run() == []
    assert ledger_lines(tmp_path) == ledger_before


def test_report_compaction_is_atomic(spark, run, tmp_path, monkeypatch):
    prior_report_path = tmp_path / "old.csv"
    prior_report_path.write_text(
        f"{','.join(REPORT_HEADERS)}\nh9,sa,idx-0,Old,Old.\ncut-short\n", "utf-8"
    )
    run("per_index", earlier_report=str(prior_report_path))
    job = Audit(spark, str(tmp_path), str(prior_report_path))
    rows_before = to_multiset(job.report.rows())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch, "report")
        audit.compact_report(job)
    assert to_multiset(job.report.rows()) == rows_before
    assert column(spark.read.parquet(f"{tmp_path}/cut_short"), "host_name") == [
        "cut-short"
    ]

    assert column(audit.compact_report(job), "copies") == [1, 1, 1, 2]
    assert column(job.report.rows(), "message") == [
        "NA",
        "OPENED. 4",
        "Old.",
        "Opened. 1",
    ]
    assert column(audit.compact_report(job), "copies") == [1, 1, 1, 1]
