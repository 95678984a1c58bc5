"""Query plans that run the audit jobs from the state stored in a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from trailsift.functions.search import is_account
from trailsift.functions.times import timestamp_literal
from trailsift.jobs import audit, rules
from trailsift.jobs.audit import Audit
from trailsift.labels import DEFAULT_ACCOUNT, DEFAULT_SHEET
from trailsift.operators.extract import extract_account_actions
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path

FIRST_RUN_AT = datetime(2024, 3, 1)
LEDGER_WRITTEN_AT = datetime(2024, 2, 19)


def _resume_audit(snapshot: Snapshot, sheet: str | None = None) -> Audit:
    """Create an audit job that resumes from the snapshot's report and ledger."""
    output_dir = scratch_path(snapshot.spark, "audit")
    return Audit(
        snapshot.spark,
        output_dir,
        snapshot.restore_report(),
        snapshot.restore_ledger(),
        sheet,
    )


def action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account's new actions in pending indices, deduplicated by host and action."""
    snapshot = Snapshot(spark, data_dir)
    job = _resume_audit(snapshot)
    account_filter = is_account(DEFAULT_ACCOUNT)
    return audit.audit_actions(
        job, snapshot.events(), snapshot.catalog(), account_filter
    )


ACTION_AUDIT_SQL = f"""
    WITH {sql.AUDIT_RUN_CTE}
    SELECT {sql.REPORT_COLUMNS} FROM unreported {sql.qualify_first_row("host_name, short_message")}
"""


def action_audit_per_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account's new actions, deduplicated by pending index, host and action."""
    snapshot = Snapshot(spark, data_dir)
    job = _resume_audit(snapshot)
    account_filter = is_account(DEFAULT_ACCOUNT)
    return audit.audit_per_index(
        job, snapshot.events(), snapshot.catalog(), account_filter
    )


ACTION_AUDIT_PER_INDEX_SQL = f"""
    WITH {sql.AUDIT_RUN_CTE}
    SELECT {sql.REPORT_COLUMNS} FROM unreported
    {sql.qualify_first_row("index_name, host_name, short_message")}
"""


def action_debut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all rows for each new (host, action) key from the first pending index that has it."""
    snapshot = Snapshot(spark, data_dir)
    job = _resume_audit(snapshot, DEFAULT_SHEET)
    account_filter = is_account(DEFAULT_ACCOUNT)
    return audit.audit_actions(
        job, snapshot.events(), snapshot.catalog(), account_filter, rules.whole_debut
    )


ACTION_DEBUT_REPORT_SQL = f"""
    WITH {sql.AUDIT_RUN_CTE}
    SELECT {sql.REPORT_COLUMNS} FROM unreported
    QUALIFY index_name = min(index_name) OVER (PARTITION BY host_name, short_message)
"""


def all_accounts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the action audit for all accounts in a single pass."""
    snapshot = Snapshot(spark, data_dir)
    job = _resume_audit(snapshot)
    account_filter = isnotnull("user_name")
    return audit.audit_actions(
        job,
        snapshot.events(),
        snapshot.catalog(),
        account_filter,
        rules.once_per_account,
    )


ALL_ACCOUNTS_AUDIT_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE}
    SELECT {sql.REPORT_COLUMNS}
    FROM {sql.with_defaults("flat WHERE user_name IS NOT NULL")} a SEMI JOIN pending USING (index_name)
    WHERE NOT EXISTS (
        FROM prior_report p
        WHERE coalesce(p.user_name, '') = a.user_name AND coalesce(p.host_name, '') = a.host_name
            AND coalesce(p.short_message, '') = a.short_message
    )
    {sql.qualify_first_row("user_name, host_name, short_message")}
"""


def action_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one example of each account action in pending indices, ignoring case and host."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "catalog")
    job = Audit(
        spark, output_dir, earlier_ledger=snapshot.restore_ledger(), sheet=DEFAULT_SHEET
    )
    return audit.catalog_actions(
        job, snapshot.events(), snapshot.catalog(), is_account(DEFAULT_ACCOUNT)
    )


ACTION_CATALOG_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE}
    SELECT {sql.REPORT_COLUMNS}
    FROM {sql.with_defaults("own WHERE host_name IS NOT NULL AND message IS NOT NULL")}
    SEMI JOIN pending USING (index_name)
    {sql.qualify_first_row("action_key")}
"""


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and return the report after three incremental runs.

    The first run sees only indices created before ``FIRST_RUN_AT``; later runs see all indices.
    The second run stops before committing the ledger and is retried. Runs share state only
    through their files.
    """
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "audit")
    actions = extract_account_actions(snapshot.events(), DEFAULT_ACCOUNT)
    catalog = snapshot.catalog()

    def run_without_commit(run_no: int, indices: DataFrame) -> Audit:
        job = Audit(spark, output_dir)
        job.write_report(actions, job.begin(indices), run_no=run_no)
        return job

    run_without_commit(
        1, catalog.filter(col("created_at") < timestamp_literal(FIRST_RUN_AT))
    ).settle_ledger()
    run_without_commit(2, catalog)
    run_without_commit(2, catalog).settle_ledger()
    run_without_commit(3, catalog).settle_ledger()
    report = Audit(spark, output_dir).report
    return report.rows_of(report.runs.numbers())


INCREMENTAL_RUN_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {sql.REPORT_COLUMNS}, if(created_at < TIMESTAMP '{FIRST_RUN_AT}', 1, 2) AS run_no
    FROM own_actions JOIN index_catalog USING (index_name)
    {sql.qualify_first_row("host_name, short_message", "run_no, index_name, seq")}
"""


def action_audit_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit actions in saved result pages. An index with an unparseable page stays pending."""
    job = Audit(spark, scratch_path(spark, "audit"))
    return audit.audit_pages(job, Snapshot(spark, data_dir).result_pages())


ACTION_AUDIT_FROM_PAGES_SQL = f"""
    WITH {sql.PAGES_CTE}
    SELECT {sql.REPORT_COLUMNS} FROM {sql.with_defaults("hits")}
    WHERE index_name NOT IN (SELECT index_name FROM saved WHERE hit_list IS NULL)
    {sql.qualify_first_row("host_name, short_message", "index_name, scan_id, page_no, hit_no")}
"""


def action_audit_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit actions in a JSON Lines dump. An index with a corrupt line stays pending."""
    dump = Snapshot(spark, data_dir).restore_dump()
    job = Audit(spark, scratch_path(spark, "audit"))
    return audit.audit_dump(job, dump, is_account(DEFAULT_ACCOUNT))


ACTION_AUDIT_FROM_EXPORT_SQL = f"""
    WITH {sql.NUMBERED_DUMP_CTE}
    SELECT {sql.REPORT_COLUMNS} FROM {sql.with_defaults("lines WHERE user_name = 'sa'")}
    WHERE index_name NOT IN (SELECT index_name FROM lines WHERE status = 'corrupt')
    {sql.qualify_first_row("host_name, short_message")}
"""


def late_document_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill actions from late-arriving documents in indices already marked as processed."""
    snapshot = Snapshot(spark, data_dir)
    job = _resume_audit(snapshot)
    account_filter = is_account(DEFAULT_ACCOUNT)
    return audit.backfill_late_documents(
        job, snapshot.events(), account_filter, LEDGER_WRITTEN_AT
    )


LATE_DOCUMENT_BACKFILL_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE}, {sql.KNOWN_KEYS_CTE}
    SELECT {sql.REPORT_COLUMNS}
    FROM own_actions
    SEMI JOIN ledger USING (index_name) ANTI JOIN known USING (host_name, short_message)
    {sql.qualify_first_row("host_name, short_message")}
        AND bool_and(coalesce(ingested_at >= TIMESTAMP '{LEDGER_WRITTEN_AT}', false))
            OVER (PARTITION BY host_name, short_message)
"""


def compact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prior report by host and action, recording each key's original row count."""
    prior_report = Snapshot(spark, data_dir).restore_report()
    return audit.compact_report(
        Audit(spark, scratch_path(spark, "audit"), prior_report)
    )


COMPACT_REPORT_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY host_name, short_message) AS copies
    FROM (SELECT coalesce(COLUMNS(*), '') FROM prior_report WHERE index_name IS NOT NULL)
    {sql.qualify_first_row("host_name, short_message", "index_name, user_name, message")}
"""
