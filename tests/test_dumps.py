"""End-to-end tests from raw server dump files through the CLI commands to the report."""

import json
import os
import shutil
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    to_multiset,
    column,
    create_df,
    list_part_files,
    read_csv,
    read_text,
    write_snapshot,
)
from trailsift.cli import main
from trailsift.jobs.tables import reload_damaged
from trailsift.labels import REPORT_HEADERS, UNKNOWN
from trailsift.plans import audits, ingest
from trailsift.sources.documents import read_logs
from trailsift.sources.exports import Dump, parse_lines
from trailsift.stores import files
from trailsift.streaming.dump_audit import DumpAudit
from trailsift.streaming.runner import stream_reader


def line(number, user="sa"):
    return json.dumps(
        {
            "@timestamp": "2024-03-04T09:00:00Z",
            "message": f"Action {number}. Details",
            "host": {"name": f"h{number % 5}"},
            "winlog": {
                "record_id": 2 * number,
                "event_data": {"SubjectUserName": user},
            },
        }
    )


def damaged(index, line_no, reason="is not one JSON object"):
    fault = f"corrupt lines: 1; the first, line {line_no}, {reason}"
    return f"index {index} is damaged and stays pending ({fault})"


def read_reported_actions(folder):
    tables = map(
        read_csv, (file for file in list_part_files(folder) if file.suffix == ".csv")
    )
    return sorted(row[3] for table in tables for row in table[1:])


def read_ledger_indices(folder):
    return sorted("".join(map(read_text, folder.rglob("ledger"))).split())


@pytest.fixture
def land(tmp_path):
    def write_dump_file(index, file_name, lines, dump="dump"):
        partition_dir = tmp_path / dump / f"index_name={index}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / file_name).write_text("".join(f"{text}\n" for text in lines))

    return write_dump_file


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Run a CLI command with @ expanded to tmp_path and return its row count and warnings."""

    def run(command_line):
        main(command_line.replace("@", f"{tmp_path}/").split())
        captured = capsys.readouterr()
        return int(captured.out.split()[0]), captured.err.splitlines()

    return run


def test_line_numbers_are_stable_when_split_size_changes(
    spark, tmp_path, configure, land
):
    land("a", "1.jsonl", map(line, range(2_000)))
    configure({"spark.sql.files.maxPartitionBytes": "70000"})
    lines_df = Dump(spark, f"{tmp_path}/dump").lines()
    configure({"spark.sql.files.maxPartitionBytes": "45000"})
    assert to_multiset(lines_df) == to_multiset(
        ("a", n + 1, line(n)) for n in range(2_000)
    )


def test_stream_loads_all_unnumbered_lines_across_restart(
    spark, tmp_path, land, command
):
    land("007", "b.jsonl", [line(0)] * 30)
    command("stream-dump --dump @dump --output @out")
    land("007", "a.jsonl", map(line, range(20)))
    land("other", "a.jsonl", [line(0)])
    command("stream-dump --dump @dump --output @out")
    valid_df = spark.read.parquet(f"{tmp_path}/out/logs").filter(
        "line_status = 'sound'"
    )
    assert column(valid_df, "seq") == [1, *range(1, 51)]
    assert command("action-audit --documents @out/logs --output @audit") == (20, [])


@pytest.mark.parametrize("job", ["load-dump", "stream-dump"])
@pytest.mark.parametrize("numbered", [False, True])
def test_rejects_mismatched_dump_format(tmp_path, land, command, job, numbered):
    land(
        "a",
        "1.jsonl",
        [json.dumps({"seq": 1, "raw_line": line(0)}) if numbered else line(0)],
    )
    with pytest.raises(Exception, match="a numbered dump|has no seq"):
        command(f"{job} --dump @dump --output @out {'' if numbered else '--numbered'}")
    assert list_part_files(tmp_path) == []


def test_downstream_commands_read_loaded_dump(spark, tmp_path, land, command):
    # The corrupt line is synthetic test data.
    land("007", "1.jsonl", [*map(line, range(50)), line(99, "ann"), "{cut", ""])
    warning = "index 007 has lines in quarantine"
    assert command("load-dump --dump @dump --output @out") == (51, [warning])
    audit_result = command("action-audit --documents @out/logs --output @audit")
    assert audit_result == (50, [damaged("007", 52)])
    assert command("analyze record_gaps --documents @out/logs --output @gaps") == (
        46,
        [],
    )
    assert command("clean-documents --documents @out/logs --output @clean") == (51, [])
    command("host-inventory --documents @out/logs --output @hosts")
    assert read_text(tmp_path / "hosts" / "host_report").count(": sa\n") == 5

    command(
        "analyze backlog_progress --documents @out/logs --audit @audit --output @progress"
    )
    progress_df = spark.read.parquet(f"{tmp_path}/progress/backlog_progress")
    assert progress_df.select("matches", "percent_done").collect() == [(50, 0.0)]


@pytest.mark.parametrize(
    ("job", "salvaged"),
    [
        ("action-audit", 1),
        ("audit-all-accounts", 1),
        ("audit-per-index", 0),
        ("debut-report", 0),
        ("action-catalog", 0),
    ],
)
def test_damaged_index_stays_pending_until_fully_loaded(
    tmp_path, land, command, job, salvaged
):
    # The corrupt line is synthetic test data.
    land("bad", "1.jsonl", [line(1), line(2)[:-5]])
    land("good", "1.jsonl", [line(3)])
    land("blank", "1.jsonl", [" "])
    load_cmd = "load-dump --dump @dump --output @out"
    audit_cmd = f"{job} --documents @out/logs --output @audit"
    command(load_cmd)
    assert command(audit_cmd) == (1 + salvaged, [damaged("bad", 2)])
    if job == "action-audit":
        assert command(audit_cmd) == (0, [damaged("bad", 2)])
    assert read_ledger_indices(tmp_path / "audit") == ["blank", "good"]

    land("bad", "1.jsonl", [line(1), line(2)])
    command(load_cmd)
    assert command(audit_cmd) == (2 - salvaged, [])
    assert read_reported_actions(tmp_path / "audit") == [
        "Action 1",
        "Action 2",
        "Action 3",
    ]
    assert read_ledger_indices(tmp_path / "audit") == ["bad", "blank", "good"]


def test_damaged_index_is_not_confirmed_merged_or_retired(tmp_path, land, command):
    # The corrupt line is synthetic test data.
    land("bad", "1.jsonl", [line(1, "ann"), "{cut"])
    land("good", "1.jsonl", [line(2, "ann")])
    (tmp_path / "done.txt").write_text("bad\ngood\n")
    command("load-dump --dump @dump --output @out")
    assert command("account-hosts --documents @out/logs --output @hosts") == (1, [])
    common_args = "--documents @out/logs --earlier-ledger @done.txt --output @audit"
    warning = "index bad was not audited in full and is pending again"
    assert command(f"repair-ledger {common_args}") == (2, [warning])
    retire_result = command(
        f"retire-indices {common_args} --account ann --before 2025-01-01"
    )
    assert retire_result == (2, ["index bad is old but not audited"])
    assert [path.name for path in (tmp_path / "out" / "logs").iterdir()] == [
        "index_name=bad"
    ]
    assert len(list_part_files(tmp_path / "audit" / "archive")) == 1


def test_progress_shows_done_failed_and_pending_indices(
    tmp_path, land, command, capsys
):
    def get_progress_rows():
        main(f"audit-progress --dump {tmp_path}/dump --output {tmp_path}/audit".split())
        return [row.split("\t") for row in capsys.readouterr().out.splitlines()[1:-1]]

    # The corrupt line is synthetic test data.
    land("bad", "1.jsonl", [line(1), '{"host":"h1"}', line(2)])
    land("good", "1.jsonl", [line(1), line(1), line(3), line(4, "ann")])
    reason = "has no object as host, winlog or event_data"
    assert command("audit-dump --dump @dump --output @audit") == (
        2,
        [damaged("bad", 2, reason)],
    )
    land("new", "1.jsonl", [line(5)])
    # This deliberately invalid gzip file verifies that a completed index is never read again.
    land("good", "2.jsonl.gz", ["not packed"])
    assert get_progress_rows() == [
        [
            "bad",
            "failed",
            "2",
            "0",
            "1",
            f"corrupt lines: 1; the first, line 2, {reason}",
        ],
        ["good", "done", "3", "2", "1", ""],
        ["new", "pending", "1", "", "0", ""],
        ["indices: 1 done, 1 failed, 1 pending"],
        ["matches done: 3 of 6 (50.0%)"],
    ]

    land("bad", "1.jsonl", [line(1), line(2)])
    assert command("audit-dump --dump @dump --output @audit") == (2, [])
    progress_rows = get_progress_rows()
    assert progress_rows[0] == ["bad", "done", "2", "1", "2", ""]
    assert progress_rows[-1] == ["matches done: 6 of 6 (100.0%)"]


@pytest.mark.parametrize("store", ["logs", "pair_counts", "report"])
def test_stream_audit_is_exactly_once_after_interruption(
    spark, tmp_path, land, command, monkeypatch, store
):
    def rename_then_fail(session, source, target, original_rename=files.rename):
        original_rename(session, source, target)
        if target.startswith(f"{tmp_path}/out/{store}/"):
            raise InterruptedError

    (tmp_path / "old.csv").write_text(
        f"{','.join(REPORT_HEADERS)}\nh0,sa,x,Action 0,\n", "utf-8"
    )
    stream_cmd = "stream-audit --dump @dump --earlier-report @old.csv --output @out"
    land("007", "b.jsonl", [line(0), line(1), line(1), line(9, "ann")])
    assert command(stream_cmd) == (1, [])
    # The corrupt line is synthetic test data.
    land("007", "a.jsonl", [line(1), "{cut", "", line(2)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interr"
    ):
        patch.setattr(files, "rename", rename_then_fail)
        command(stream_cmd)
    land("other", "a.jsonl", [line(2), line(3)])
    assert command(stream_cmd) == (3, [])

    assert read_reported_actions(tmp_path / "out") == [
        "Action 1",
        "Action 2",
        "Action 3",
    ]
    pairs_df = (
        DumpAudit(spark, "sa", f"{tmp_path}/out")
        .result()
        .select("host_name", "documents")
    )
    assert dict(pairs_df.collect()) == {"h1": 3, "h2": 2, "h3": 1}
    lines_df = spark.read.parquet(f"{tmp_path}/out/logs").filter(
        "line_status <> 'blank'"
    )
    assert to_multiset(lines_df.select("raw_line")) == {(None,): 8, ("{cut",): 1}


def test_streamed_index_is_audited_once_after_reload(spark, tmp_path, land, command):
    stream_cmd = "stream-dump --dump @dump"
    reload_cmd = "reload-damaged --dump @again --output @out"
    audit_cmd = "action-audit --documents @out/logs --output @audit"
    # The corrupt lines are synthetic test data.
    land("007", "a.jsonl", [line(0), "{cut"])
    land("lost", "a.jsonl", ["{cut"])
    land("worse", "a.jsonl", [line(7), "{cut"])
    land("whole", "a.jsonl", [line(8)])
    command(f"{stream_cmd} --output @out")
    assert command(audit_cmd)[0] == 3 and read_ledger_indices(tmp_path / "audit") == [
        "whole"
    ]

    land("007", "a.jsonl", [line(0), line(1), "", line(2)], dump="again")
    land("worse", "a.jsonl", ["{cut"], dump="again")
    # This line uses the numbered dump format, so reading it would raise an error.
    land("whole", "a.jsonl", [json.dumps({"seq": 1, "raw_line": "{}"})], dump="again")
    warnings = [
        "index worse is damaged in this dump too",
        "index lost is damaged and not in this dump",
    ]
    assert command(reload_cmd) == (1, warnings)
    assert command(reload_cmd) == (0, warnings)

    land("007", "b.jsonl", [line(3)])
    command(f"{stream_cmd} --output @out")
    events_df = read_logs(spark, f"{tmp_path}/out/logs").events
    assert column(events_df.filter("index_name = '007'"), "seq") == [1, 2, 4, 5]
    assert command(audit_cmd)[0] == 3 and read_ledger_indices(tmp_path / "audit") == [
        "007",
        "whole",
    ]
    assert read_reported_actions(tmp_path / "audit") == [
        f"Action {n}" for n in (0, 1, 2, 3, 7, 8)
    ]
    assert spark.read.parquet(f"{tmp_path}/out/_earlier_logs=000001").count() == 2


def test_interrupted_reload_leaves_index_damaged(
    spark, tmp_path, monkeypatch, land, command
):
    # The corrupt lines are synthetic test data.
    for file_name, lines in {
        "a.jsonl": [line(0), "{cut"],
        "b.jsonl": ["{cut", line(3)],
    }.items():
        land("a", file_name, lines)
        command("stream-dump --dump @dump --output @out")
    land("a", "a.jsonl", map(line, range(4)), dump="again")
    dump = Dump(spark, f"{tmp_path}/again")
    original_rename = files.rename

    for fail_at in range(5):
        output_dir, call_counter = (
            str(shutil.copytree(tmp_path / "out", tmp_path / f"out{fail_at}")),
            count(),
        )

        def rename_or_fail(*args):
            if next(call_counter) == fail_at:
                raise InterruptedError
            original_rename(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "rename", rename_or_fail)
            reload_damaged(dump, output_dir)
        assert column(reload_damaged(dump, output_dir), "index_status") == ["reloaded"]
        logs = read_logs(spark, f"{output_dir}/logs")
        assert logs.faults.isEmpty() and column(logs.events, "record_id") == [
            0,
            2,
            4,
            6,
        ]


def test_reload_requires_table_written_by_stream_dump(land, command):
    land("a", "a.jsonl", [line(0)])
    with pytest.raises(ValueError, match="no stream has loaded"):
        command("reload-damaged --dump @dump --output @out")
    command("stream-audit --dump @dump --output @out")
    with pytest.raises(SystemExit, match="belongs to stream-audit"):
        command("reload-damaged --dump @dump --output @out")


def test_stream_audit_starts_on_empty_source_and_ignores_file_age(spark, tmp_path):
    (dump_dir := tmp_path / "dump").mkdir()
    job = DumpAudit(spark, "sa", f"{tmp_path}/out")
    query = job.start(
        Dump(spark, str(dump_dir)).read(stream_reader(spark)), every="1 second"
    )
    try:
        for number, mtime in enumerate([2e9, 1e9]):
            (file := tmp_path / "a.jsonl").write_text(line(number))
            os.utime(file, (mtime, mtime))
            (partition_dir := dump_dir / f"index_name=00{number}").mkdir()
            file.rename(partition_dir / file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert column(job.result(), "index_name") == ["000", "001"]


@pytest.mark.parametrize("job", ["action-audit", "host-inventory"])
@pytest.mark.parametrize("folders", [[], ["index_name", "line_status"]])
def test_rejects_input_without_account_column(spark, tmp_path, command, job, folders):
    df = spark.range(3).selectExpr(
        "'a' AS index_name", "id AS seq", "'sound' AS line_status"
    )
    df.write.partitionBy(*folders).parquet(f"{tmp_path}/rows")
    with pytest.raises(ValueError, match="has an account"):
        command(f"{job} --documents @rows --output @audit")
    assert not (tmp_path / "audit").exists()


@pytest.mark.parametrize("job", ["audit-dump", "check-dump"])
def test_warnings_list_failed_indices(land, command, job):
    # The corrupt line is synthetic test data.
    land("bad", "1.jsonl", ["{cut"])
    land("good", "1.jsonl", [line(1)])
    _, warnings = command(f"{job} --dump @dump --output @out")
    short_warning = "index bad is damaged and stays pending"
    assert warnings == [damaged("bad", 1) if job == "audit-dump" else short_warning]


def test_line_with_injected_end_sentinel_is_corrupt(spark):
    # This synthetic line tries to close the JSON array that wraps it during parsing.
    injected_line = '{"message":"a"},{"_end_of_trailsift_input":true}]} junk'
    parsed_df = parse_lines(create_df(spark, "export_lines", [("a", 1, injected_line)]))
    assert column(parsed_df, "line_status") == ["corrupt"]


def test_string_hit_is_not_parsed_as_document(spark, tmp_path):
    source = json.loads(line(1)) | {"message": '{"looks": "like JSON"}'}
    string_hit = json.dumps({"_source": source})
    body = json.dumps(
        {"hits": {"hits": [string_hit, {"_source": source}, f" \n{string_hit}"]}}
    )
    snapshot_dir = write_snapshot(tmp_path, result_pages=[(1, "a", 1, body)])
    hits_df = ingest.explode_hits(spark, snapshot_dir).select("hit_no", "message")
    assert to_multiset(hits_df) == to_multiset(
        [(1, None), (2, source["message"]), (3, None)]
    )
    assert column(ingest.union_indices(spark, snapshot_dir), "host_name") == ["h1"]
    assert column(audits.action_audit_from_pages(spark, snapshot_dir), "user_name") == [
        "sa",
        UNKNOWN,
    ]
