"""Command-line interface with one subcommand per job, configured by account and path options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from operator import methodcaller
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from trailsift import labels, schemas
from trailsift.analytics import (
    accounts,
    actions,
    activity,
    context,
    coverage,
    estimates,
    forensics,
    hosts,
    messages,
    quality,
    sign_ins,
)
from trailsift.functions.search import is_account
from trailsift.jobs import (
    audit,
    progress,
    repair,
    reports,
    retention,
    rules,
    sharing,
    summaries,
    tables,
)
from trailsift.models import (
    event_codes,
    host_clusters,
    likely_hosts,
    message_templates,
    unusual_days,
    volume_forecast,
)
from trailsift.operators.extract import nest_events
from trailsift.operators.indices import IndexSet, list_indices, pending_indices
from trailsift.plans.registry import discover_plans
from trailsift.session import build_session
from trailsift.sources.documents import (
    Logs,
    to_events,
    read_catalog,
    read_documents,
    read_events,
    read_logs,
    detect_source_schema,
)
from trailsift.sources.exports import Dump
from trailsift.sources.pages import read_pages
from trailsift.stores.index_table import IndexTable
from trailsift.stores.log_table import LogTable, select_quarantined_lines
from trailsift.stores.parts import publish_version
from trailsift.stores.scratch import materialize
from trailsift.streaming.account_sessions import AccountSessions
from trailsift.streaming.dump_audit import DumpAudit
from trailsift.streaming.export_ingest import ExportIngest
from trailsift.streaming.host_inventory import HostInventory
from trailsift.streaming.hourly_activity import HourlyActivity
from trailsift.streaming.new_actions import NewActions
from trailsift.streaming.runner import read_file_stream, stream_reader
from trailsift.streaming.sign_in_alerts import SignInAlerts

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame]

# Each analysis takes flattened events first. Other arguments are injected by parameter name.
_ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        accounts.account_blind_spots,
        accounts.account_spellings,
        accounts.concurrent_hosts,
        accounts.shared_account_attribution,
        actions.action_changes,
        actions.action_families,
        actions.action_templates,
        actions.action_transitions,
        actions.rare_actions,
        actions.review_sample,
        activity.activity_rollup,
        activity.activity_sessions,
        activity.activity_times,
        activity.host_discovery_curve,
        activity.off_hours_activity,
        activity.volume_spikes,
        context.new_action_context,
        coverage.audit_run_summary,
        coverage.backlog_progress,
        coverage.count_matches_per_index,
        coverage.ledger_reconcile,
        estimates.approx_hosts_per_account,
        estimates.heavy_host_actions,
        event_codes.classify_events,
        forensics.clock_shifts,
        forensics.log_wipes,
        forensics.sign_in_trail,
        host_clusters.host_behaviour_clusters,
        hosts.host_name_variants,
        hosts.host_profiles,
        hosts.host_summary,
        hosts.similar_hosts,
        likely_hosts.expected_hosts,
        message_templates.learned_message_templates,
        messages.message_fields,
        messages.source_addresses,
        quality.fast_clocks,
        quality.field_completeness,
        quality.ingest_lag_quantiles,
        quality.record_gaps,
        sign_ins.account_origins,
        sign_ins.exposure_spread,
        sign_ins.host_rank,
        sign_ins.linked_host_groups,
        sign_ins.paths_to_account_hosts,
        summaries.track_key_growth,
        unusual_days.unusual_host_days,
        volume_forecast.daily_volume_forecast,
    )
}

_OPTIONS = {
    "--output": {"required": True, "help": "folder that the job writes into"},
    "--documents": {
        "required": True,
        "help": "nested documents, or the logs of a loaded dump",
    },
    "--format": {
        "default": "parquet",
        "help": "Spark format of the input (default: parquet)",
    },
    "--catalog": {
        "help": "Parquet list of indices (default: those that hold documents)"
    },
    "--account": {"default": labels.DEFAULT_ACCOUNT, "help": "default: %(default)s"},
    "--by-word": {
        "action": "store_true",
        "help": "take any name that has the account as a word",
    },
    "--domain": {"default": labels.DEFAULT_DOMAIN, "help": "default: %(default)s"},
    "--earlier-report": {"help": "CSV report to go on from; only read"},
    "--earlier-ledger": {
        "help": "text file of finished indices to go on from; only read"
    },
    "--audit": {"help": "output folder of an audit, for the analyses of its progress"},
    "--sheet": {
        "default": labels.DEFAULT_SHEET,
        "help": "sheet label (default: %(default)s)",
    },
    "--sheet-rows": {
        "type": int,
        "default": reports.MAX_ROWS_PER_SHEET,
        "help": "default: %(default)s",
    },
    "--closed-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "UTC time at which the ledger was last written",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "UTC time that ends the earlier period, for analyses that compare or predict",
    },
    "--before": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "UTC time before which an index must have had its last event and arrival",
    },
    "--index": {"required": True, "nargs": "+", "help": "names of indices"},
    "--dry-run": {"action": "store_true", "help": "only show what would be done"},
    "--secret-file": {
        "required": True,
        "type": Path,
        "help": "local file that holds the secret",
    },
    "--private": {"required": True, "help": "folder for the aliases, outside --output"},
    "--dump": {
        "required": True,
        "help": "JSON-lines files in folders index_name=<name>",
    },
    "--numbered": {
        "action": "store_true",
        "help": "each line holds a seq and a raw_line",
    },
    "--pages": {"required": True, "help": "table of saved result pages"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up)"
    },
    "--batch-bytes": {
        "type": int,
        "help": "input size of a batch (default: all that is new)",
    },
    "--data-dir": {"required": True, "help": "folder of the snapshot's tables"},
    "analysis": {
        "choices": _ANALYSES,
        "metavar": "ANALYSIS",
        "help": "one of: %(choices)s",
    },
    "plan": {
        "choices": discover_plans(),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
}
_DOCUMENT_OPTIONS = ("--documents", "--format")
_ACCOUNT_OPTIONS = ("--account", "--by-word")
_HISTORY_OPTIONS = ("--earlier-report", "--earlier-ledger")
_STREAMING_OPTIONS = ("--every", "--batch-bytes")

# Options registered as a tuple form a required, mutually exclusive group.
_COMMANDS: dict[Command, Sequence[str | tuple[str, ...]]] = {}


def _register_command(*options: str | tuple[str, ...]) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = (*options, "--output")
        return command

    return register


def _load_events(spark: SparkSession, args: Args) -> DataFrame:
    return read_events(spark, args.documents, args.format)


def _load_logs(spark: SparkSession, args: Args) -> Logs:
    logs = read_logs(spark, args.documents, args.format)
    return (
        logs._replace(indices=read_catalog(spark, args.catalog))
        if args.catalog
        else logs
    )


def _load_events_and_catalog(
    spark: SparkSession, args: Args
) -> tuple[DataFrame, DataFrame]:
    return _load_logs(spark, args)[:2]


def _open_dump(spark: SparkSession, args: Args) -> Dump:
    return Dump(spark, args.dump, args.numbered)


def _account_filter(args: Args) -> Column:
    return is_account(args.account, args.by_word)


def _create_audit(spark: SparkSession, args: Args) -> audit.Audit:
    options = {
        name: vars(args).get(name)
        for name in ("earlier_report", "earlier_ledger", "sheet")
    }
    return audit.Audit(spark, args.output, **options)


def _read_event_stream(spark: SparkSession, args: Args) -> DataFrame:
    schema = detect_source_schema(spark, args.documents, args.format)
    rows = read_file_stream(
        spark, args.documents, schema, args.format, maxBytesPerTrigger=args.batch_bytes
    )
    return to_events(rows, args.documents)


def _read_line_stream(spark: SparkSession, args: Args) -> DataFrame:
    return _open_dump(spark, args).read(
        stream_reader(spark, maxBytesPerTrigger=args.batch_bytes)
    )


def _print_index_warnings(indices: DataFrame, message: str) -> None:
    for (name,) in list_indices(indices).orderBy("index_name").toLocalIterator():
        print(f"index {name} {message}", file=sys.stderr)


def _print_table(indices: DataFrame) -> None:
    print(*indices.columns, sep="\t")
    for row in indices.orderBy("index_name").toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


@_register_command(*_DOCUMENT_OPTIONS, "--catalog", "--account")
def host_inventory(spark: SparkSession, args: Args) -> DataFrame:
    """Write a text report of every host on which the account was active."""
    return reports.host_inventory(
        *_load_events_and_catalog(spark, args), args.account, args.output
    )


@_register_command(
    *_DOCUMENT_OPTIONS, "--catalog", *_ACCOUNT_OPTIONS, *_HISTORY_OPTIONS
)
def action_audit(spark: SparkSession, args: Args) -> DataFrame:
    """Append the account's new actions, deduplicated by host and action."""
    events, indices, faults = _load_logs(spark, args)
    return audit.audit_actions(
        _create_audit(spark, args),
        events,
        indices,
        _account_filter(args),
        faults=faults,
    )


@_register_command(
    *_DOCUMENT_OPTIONS, "--catalog", *_ACCOUNT_OPTIONS, *_HISTORY_OPTIONS
)
def audit_per_index(spark: SparkSession, args: Args) -> DataFrame:
    """Append new actions, deduplicated by index, host and action, and count matches per index."""
    events, indices, faults = _load_logs(spark, args)
    return audit.audit_per_index(
        _create_audit(spark, args), events, indices, _account_filter(args), faults
    )


@_register_command(
    *_DOCUMENT_OPTIONS, "--catalog", *_ACCOUNT_OPTIONS, *_HISTORY_OPTIONS, "--sheet"
)
def debut_report(spark: SparkSession, args: Args) -> DataFrame:
    """Append every occurrence of a new action in the index where it first appears."""
    job, (events, indices, faults) = _create_audit(spark, args), _load_logs(spark, args)
    return audit.audit_actions(
        job, events, indices, _account_filter(args), rules.whole_debut, faults
    )


@_register_command(
    *_DOCUMENT_OPTIONS, "--catalog", *_ACCOUNT_OPTIONS, "--earlier-ledger", "--sheet"
)
def action_catalog(spark: SparkSession, args: Args) -> DataFrame:
    """Append one example of each action, ignoring case and host."""
    events, indices, faults = _load_logs(spark, args)
    return audit.catalog_actions(
        _create_audit(spark, args), events, indices, _account_filter(args), faults
    )


@_register_command(*_DOCUMENT_OPTIONS, "--catalog", *_HISTORY_OPTIONS)
def audit_all_accounts(spark: SparkSession, args: Args) -> DataFrame:
    """Append new actions for all accounts, deduplicated by account, host and action."""
    job, (events, indices, faults) = _create_audit(spark, args), _load_logs(spark, args)
    has_account = isnotnull("user_name")
    return audit.audit_actions(
        job, events, indices, has_account, rules.once_per_account, faults
    )


@_register_command("--dump", "--numbered", *_ACCOUNT_OPTIONS, *_HISTORY_OPTIONS)
def audit_dump(spark: SparkSession, args: Args) -> DataFrame:
    """Run the action audit on a JSON-lines dump, or retry its failed indices."""
    return audit.audit_dump(
        _create_audit(spark, args), _open_dump(spark, args), _account_filter(args)
    )


@_register_command("--pages", "--format", *_HISTORY_OPTIONS)
def audit_pages(spark: SparkSession, args: Args) -> DataFrame:
    """Run the action audit on saved result pages."""
    return audit.audit_pages(
        _create_audit(spark, args), read_pages(spark, args.pages, args.format)
    )


@_register_command(
    ("--documents", "--dump"),
    "--format",
    "--catalog",
    "--numbered",
    *_ACCOUNT_OPTIONS,
    *_HISTORY_OPTIONS,
)
def audit_progress(spark: SparkSession, args: Args) -> DataFrame:
    """Show the done, failed and pending indices of the audit in --output without modifying it."""
    if args.dump:
        indices, event_reader = (dump := _open_dump(spark, args)).indices(), dump.events
    else:
        events, indices = _load_events_and_catalog(spark, args)
        event_reader = methodcaller("keep", events)
    index_progress = progress.get_index_progress(
        _create_audit(spark, args), indices, event_reader, _account_filter(args)
    )
    _print_table(index_progress := materialize(index_progress, "progress"))
    summary = progress.summarize_progress(index_progress).first()
    percent_suffix = f" ({summary.percent_done}%)" if summary.matches else ""
    print(
        f"indices: {summary.done} done, {summary.failed} failed, {summary.pending} pending"
    )
    print(f"matches done: {summary.done_matches} of {summary.matches}{percent_suffix}")
    return index_progress


@_register_command(
    *_DOCUMENT_OPTIONS, *_ACCOUNT_OPTIONS, *_HISTORY_OPTIONS, "--dry-run"
)
def repair_ledger(spark: SparkSession, args: Args) -> DataFrame:
    """Reopen indices that are marked as done but whose actions are missing from the report."""
    job, (events, _, faults) = _create_audit(spark, args), read_logs(
        spark, args.documents, args.format
    )
    if not args.dry_run:
        return repair.repair_ledger(job, events, _account_filter(args), faults)
    findings = materialize(
        repair.verify_ledger(job, events, _account_filter(args), faults), "findings"
    )
    _print_table(findings)
    return findings


@_register_command("--index", "--earlier-ledger")
def reopen_indices(spark: SparkSession, args: Args) -> DataFrame:
    """Remove the given indices from the ledger so that the next audit reprocesses them."""
    (job := _create_audit(spark, args)).settle_ledger()
    ledger_indices = list_indices(job.ledger.entries())
    selected_indices = IndexSet(
        ledger_indices.filter(col("index_name").isin(args.index))
    )
    if unknown_names := {*args.index} - selected_indices.names:
        sys.exit(f"the ledger does not have {', '.join(sorted(unknown_names))}")
    job.ledger.reopen(selected_indices.table)
    return selected_indices.table


@_register_command(
    "--documents", "--account", "--audit", "--earlier-ledger", "--before"
)
def retire_indices(spark: SparkSession, args: Args) -> DataFrame:
    """Remove expired, audited indices from the log table and archive the account's documents."""
    job = audit.Audit(
        spark, args.audit or args.output, earlier_ledger=args.earlier_ledger
    )
    table = IndexTable(spark, args.documents)
    ledger = job.finished_indices()
    indices = retention.retire_indices(
        table, ledger, args.account, args.before, args.output
    )
    indices = publish_version(indices, f"{args.output}/retention")
    _print_index_warnings(
        indices.filter(col("index_status") == retention.OVERDUE),
        "is old but not audited",
    )
    return indices


@_register_command(
    *_DOCUMENT_OPTIONS, *_ACCOUNT_OPTIONS, *_HISTORY_OPTIONS, "--closed-at"
)
def backfill(spark: SparkSession, args: Args) -> DataFrame:
    """Append late-arriving actions that were ingested after their index was marked as done."""
    job = _create_audit(spark, args)
    events = _load_events(spark, args)
    return audit.backfill_late_documents(
        job, events, _account_filter(args), args.closed_at
    )


@_register_command("--earlier-report")
def compact_report(spark: SparkSession, args: Args) -> DataFrame:
    """Rewrite the report, deduplicated by host and action."""
    return audit.compact_report(_create_audit(spark, args))


@_register_command(*_DOCUMENT_OPTIONS, "--domain")
def domain_users(spark: SparkSession, args: Args) -> DataFrame:
    """Write the list of the domain's users."""
    return reports.list_domain_users(
        _load_events(spark, args), args.domain, args.output
    )


@_register_command(*_DOCUMENT_OPTIONS, "--domain")
def domain_actions(spark: SparkSession, args: Args) -> DataFrame:
    """Write a CSV of the domain users' actions with their timestamps."""
    return reports.report_domain_actions(
        _load_events(spark, args), args.domain, args.output
    )


@_register_command(*_DOCUMENT_OPTIONS, "--account", "--sheet-rows")
def export_sheets(spark: SparkSession, args: Args) -> DataFrame:
    """Export the account's full audit trail as files that fit a spreadsheet's row limit."""
    return reports.export_sheets(
        _load_events(spark, args), args.account, args.output, args.sheet_rows
    )


@_register_command(*_DOCUMENT_OPTIONS, "--account")
def timeline(spark: SparkSession, args: Args) -> DataFrame:
    """Write the account's events on all machines in time order, with fast clocks corrected."""
    return reports.write_timeline(_load_events(spark, args), args.account, args.output)


@_register_command(*_DOCUMENT_OPTIONS, "--account", "--secret-file", "--private")
def pseudonymise(spark: SparkSession, args: Args) -> DataFrame:
    """Export the log with pseudonyms for hosts, domains, addresses and all other accounts."""
    events = _load_events(spark, args)
    secret = args.secret_file.read_text("utf-8").strip()
    return sharing.pseudonymise(events, args.account, secret, args.output, args.private)


@_register_command("--dump", "--numbered")
def load_dump(spark: SparkSession, args: Args) -> DataFrame:
    """Load a dump into a flat log table and quarantine corrupt lines."""
    loaded = tables.load_dump(
        _open_dump(spark, args).lines(), args.output, has_copies=args.numbered
    )
    lines = LogTable(spark, f"{args.output}/logs").latest_lines()
    _print_index_warnings(select_quarantined_lines(lines), "has lines in quarantine")
    return loaded


@_register_command("--dump", "--numbered")
def reload_damaged(spark: SparkSession, args: Args) -> DataFrame:
    """Reload corrupt indices from a new dump into the table of a stopped stream-dump job."""
    if DumpAudit(spark, labels.DEFAULT_ACCOUNT, args.output).has_run():
        sys.exit(
            f"{args.output} belongs to stream-audit, whose report would miss the new lines"
        )
    status = tables.reload_damaged(_open_dump(spark, args), args.output)
    status_col = col("index_status")
    _print_index_warnings(
        status.filter(status_col == "failed"), "is damaged in this dump too"
    )
    _print_index_warnings(
        status.filter(status_col == "missing"), "is damaged and not in this dump"
    )
    return status.filter(status_col == "reloaded")


@_register_command("--dump", "--numbered")
def check_dump(spark: SparkSession, args: Args) -> DataFrame:
    """Validate a dump, assign each index a status and record the valid indices."""
    status = tables.check_dump(_open_dump(spark, args).lines(), args.output)
    _print_index_warnings(
        status.filter(col("index_status") == "failed"), "is damaged and stays pending"
    )
    return status


@_register_command(*_DOCUMENT_OPTIONS)
def clean_documents(spark: SparkSession, args: Args) -> DataFrame:
    """Write the documents with duplicate events removed."""
    source = spark, args.documents, args.format
    is_nested = detect_source_schema(*source) == schemas.DOCUMENTS_SCHEMA
    documents = (
        read_documents(*source) if is_nested else nest_events(read_events(*source))
    )
    return tables.clean_documents(documents, args.output)


@_register_command(*_DOCUMENT_OPTIONS, "--catalog")
def account_hosts(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert activity from new, valid indices into the table of hosts and times per account."""
    events, indices, faults = _load_logs(spark, args)
    valid_indices = indices if faults is None else pending_indices(indices, faults)
    return tables.upsert_account_hosts(events, valid_indices, args.output)


@_register_command(
    *_DOCUMENT_OPTIONS, "--account", "--earlier-report", *_STREAMING_OPTIONS
)
def stream_actions(spark: SparkSession, args: Args) -> DataFrame:
    """Report new actions as files arrive, deduplicated by host and action across all runs."""
    job = NewActions(spark, args.account, args.output, args.earlier_report)
    return job.run(_read_event_stream(spark, args), args.every)


@_register_command(*_DOCUMENT_OPTIONS, "--account", *_STREAMING_OPTIONS)
def stream_hosts(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain a live table of the account's hosts."""
    job = HostInventory(spark, args.account, args.output)
    return job.run(_read_event_stream(spark, args), args.every)


@_register_command(*_DOCUMENT_OPTIONS, "--account", *_STREAMING_OPTIONS)
def stream_hours(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain hourly counts of the account's events per host."""
    job = HourlyActivity(spark, args.account, args.output)
    return job.run(_read_event_stream(spark, args), args.every)


@_register_command(*_DOCUMENT_OPTIONS, "--account", *_STREAMING_OPTIONS)
def stream_sessions(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain a table of the account's activity sessions."""
    job = AccountSessions(spark, args.account, args.output)
    return job.run(_read_event_stream(spark, args), args.every)


@_register_command(*_DOCUMENT_OPTIONS, *_STREAMING_OPTIONS)
def stream_alerts(spark: SparkSession, args: Args) -> DataFrame:
    """Raise alerts for sign-ins that succeed right after several failed attempts."""
    job = SignInAlerts(spark, args.output)
    return job.run(_read_event_stream(spark, args), args.every)


@_register_command("--dump", "--numbered", "--account", *_STREAMING_OPTIONS)
def stream_dump(spark: SparkSession, args: Args) -> DataFrame:
    """Ingest dump files as they arrive, loading each line exactly once."""
    job = ExportIngest(spark, args.account, args.output)
    return job.run(_read_line_stream(spark, args), args.every)


@_register_command(
    "--dump", "--numbered", "--account", "--earlier-report", *_STREAMING_OPTIONS
)
def stream_audit(spark: SparkSession, args: Args) -> DataFrame:
    """Ingest dump files as they arrive and report the account's new actions."""
    job = DumpAudit(spark, args.account, args.output, args.earlier_report)
    return job.run(_read_line_stream(spark, args), args.every)


@_register_command(
    "analysis",
    *_DOCUMENT_OPTIONS,
    "--catalog",
    "--account",
    "--cutoff",
    "--audit",
    *_HISTORY_OPTIONS,
)
def analyze(spark: SparkSession, args: Args) -> DataFrame:
    """Run an analysis of the documents for any account and store its result as Parquet."""

    def require_option(option: str):
        return vars(args)[option] or sys.exit(f"{args.analysis} needs --{option}")

    def open_audit() -> audit.Audit:
        return audit.Audit(
            spark, require_option("audit"), args.earlier_report, args.earlier_ledger
        )

    analysis, (events, catalog) = _ANALYSES[args.analysis], _load_events_and_catalog(
        spark, args
    )
    arg_providers = {
        "account": lambda: args.account,
        "catalog": lambda: catalog,
        "cutoff": lambda: require_option("cutoff"),
        "start": lambda: require_option("cutoff").date(),
        "ledger": lambda: open_audit().finished_indices(),
        "report": lambda: open_audit().report.keys(),
        "output_dir": lambda: args.output,
    }
    parameters = inspect.signature(analysis).parameters
    result = analysis(
        events,
        **{name: arg_providers[name]() for name in parameters if name in arg_providers},
    )
    return publish_version(result, f"{args.output}/{args.analysis}")


@_register_command("plan", "--data-dir")
def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a predefined query over a snapshot and store its result as Parquet."""
    result = discover_plans()[args.plan](spark, args.data_dir)
    return publish_version(result, f"{args.output}/{args.plan}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trailsift", description="Audit accounts in event logs."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **_OPTIONS[option])
                continue
            group = subparser.add_mutually_exclusive_group(required=True)
            for alternative in option:
                group.add_argument(
                    alternative, **_OPTIONS[alternative] | {"required": False}
                )
    return parser


@contextmanager
def _log_warnings_to_console() -> Iterator[None]:
    logger = logging.getLogger("trailsift")
    handler = logging.StreamHandler()
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"trailsift {args.command.__name__}"
    )
    with _log_warnings_to_console():
        print(f"{args.command(spark, args).count()} rows in {args.output}")
