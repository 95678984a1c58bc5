import pytest

from tests.support import run_sql
from trailsift.cli import main
from trailsift.plans.registry import discover_plans, get_reference_sql
from trailsift.sources.snapshot import Snapshot

INPUT_ARGS = "--documents {documents} --catalog {catalog}"
HISTORY_ARGS = "--earlier-report {report} --earlier-ledger {ledger}"

# Maps each plan name to a CLI command that must produce the same row count.
COMMANDS = {
    "host_inventory": f"host-inventory {INPUT_ARGS}",
    "action_audit": f"action-audit {INPUT_ARGS} {HISTORY_ARGS} --account sa",
    "first_per_host_action": "action-audit --documents {documents}",
    "action_audit_per_index": f"audit-per-index {INPUT_ARGS} {HISTORY_ARGS}",
    "action_debut_report": f"debut-report {INPUT_ARGS} {HISTORY_ARGS}",
    "action_catalog": f"action-catalog {INPUT_ARGS} --earlier-ledger {{ledger}} --sheet Цех:[1]*",
    "all_accounts_audit": f"audit-all-accounts {INPUT_ARGS} {HISTORY_ARGS}",
    "action_audit_from_export": "audit-dump --dump {dump} --numbered",
    "action_audit_from_pages": "audit-pages --pages {pages}",
    "late_document_backfill": (
        f"backfill --documents {{documents}} {HISTORY_ARGS} --closed-at 2024-02-19"
    ),
    "compact_report": "compact-report --earlier-report {report}",
    "domain_users": "domain-users --documents {documents} --domain sa",
    "domain_user_actions": "domain-actions --documents {documents}",
    "export_sheet_report": "export-sheets --documents {documents} --sheet-rows 300",
    "scan_logs": "load-dump --dump {dump} --numbered",
    "isolate_failed_indices": "check-dump --dump {dump} --numbered",
    "drop_resent_events": "clean-documents --documents {documents}",
    "upsert_account_hosts": f"account-hosts {INPUT_ARGS}",
    "stream_new_actions": "stream-actions --documents {documents} --earlier-report {report}",
    "stream_host_inventory": "stream-hosts --documents {documents}",
    "stream_hourly_activity": "stream-hours --documents {documents}",
    "stream_account_sessions": "stream-sessions --documents {documents}",
    "stream_failures_then_success": "stream-alerts --documents {documents}",
    "stream_export_ingest": "stream-dump --dump {dump} --numbered",
    "stream_dump_audit": "stream-audit --dump {bare_dump} --earlier-report {report}",
    "repair_ledger": f"repair-ledger --documents {{documents}} {HISTORY_ARGS}",
    "account_timeline": "timeline --documents {documents}",
    "pseudonymise_logs": (
        "pseudonymise --documents {documents} --secret-file {private}/secret --private {private}"
    ),
    "sign_in_trail": "analyze sign_in_trail --documents {documents}",
    "log_wipes": "analyze log_wipes --documents {documents}",
    "rare_actions": "analyze rare_actions --documents {documents} --account sa",
    "activity_times": "analyze activity_times --documents {documents}",
    "action_changes": "analyze action_changes --documents {documents} --cutoff 2024-03-04",
    "count_matches_per_index": f"analyze count_matches_per_index {INPUT_ARGS}",
    "ledger_reconcile": f"analyze ledger_reconcile {INPUT_ARGS} {HISTORY_ARGS} --audit {{snapshot}}/none",
    "audit_run_summary": f"analyze audit_run_summary {INPUT_ARGS} {HISTORY_ARGS} --audit {{snapshot}}/none",
    "record_gaps": "query record_gaps --data-dir {snapshot}",
}


@pytest.fixture(scope="module")
def paths(spark, odd_dir, tmp_path_factory):
    snapshot = Snapshot(spark, odd_dir)
    private_dir = tmp_path_factory.mktemp("private")
    # Dummy secret, used only for testing.
    (private_dir / "secret").write_text("not a real one\n")
    return {
        "private": private_dir,
        "bare_dump": snapshot.restore_bare_dump().path,
        "snapshot": odd_dir,
        "documents": snapshot.path_of("winlog_docs"),
        "catalog": snapshot.path_of("index_catalog"),
        "pages": snapshot.path_of("result_pages"),
        "report": snapshot.restore_report(),
        "ledger": snapshot.restore_ledger(),
        "dump": snapshot.restore_dump().path,
    }


@pytest.mark.parametrize("plan", COMMANDS)
def test_command_row_count_matches_reference_sql(
    paths, odd_dir, tmp_path, capsys, plan
):
    main(
        [
            *(arg.format(**paths) for arg in COMMANDS[plan].split()),
            "--output",
            str(tmp_path),
        ]
    )
    expected_count = len(
        run_sql(odd_dir, get_reference_sql(discover_plans()[plan])).fetchall()
    )
    assert capsys.readouterr().out == f"{expected_count} rows in {tmp_path}\n"
    assert any(tmp_path.iterdir())


def test_forecast_analysis_requires_cutoff(paths, tmp_path):
    command = ["analyze", "daily_volume_forecast", "--documents", paths["documents"]]
    with pytest.raises(SystemExit, match="--cutoff"):
        main([*command, "--output", str(tmp_path)])
    main([*command, "--output", str(tmp_path), "--cutoff", "2024-03-25"])
    assert (tmp_path / "daily_volume_forecast").exists()


def run_and_capture_output(command, paths, output_dir, capsys):
    main(
        [*(arg.format(**paths) for arg in command.split()), "--output", str(output_dir)]
    )
    return capsys.readouterr().out.splitlines()


def test_audit_progress_matches_backlog_query(paths, odd_dir, tmp_path, capsys):
    stdout_lines = run_and_capture_output(
        f"audit-progress {INPUT_ARGS} {HISTORY_ARGS}", paths, tmp_path, capsys
    )
    backlog = run_sql(
        odd_dir, get_reference_sql(discover_plans()["backlog_progress"])
    ).fetchone()
    indices, pending, matches, done_matches, percent = backlog
    assert stdout_lines[-3:-1] == [
        f"indices: {indices - pending} done, 0 failed, {pending} pending",
        f"matches done: {done_matches} of {matches} ({percent}%)",
    ]
    assert not any(tmp_path.iterdir())


def test_repair_dry_run_prints_findings_without_writing_ledger(
    paths, odd_dir, tmp_path, capsys
):
    command = f"repair-ledger --documents {{documents}} {HISTORY_ARGS} --dry-run"
    findings = sorted(
        run_sql(
            odd_dir, get_reference_sql(discover_plans()["repair_ledger"])
        ).fetchall()
    )
    stdout_lines = run_and_capture_output(command, paths, tmp_path, capsys)
    assert stdout_lines[1:-1] == ["\t".join(map(str, row)) for row in findings]
    assert not (tmp_path / "ledger").exists()
