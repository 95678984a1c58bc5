"""Query plans for loading dumps and saved pages, combining sources and updating derived tables."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.functions.search import is_account
from trailsift.jobs import tables
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.operators.extract import extract_account_actions, union_sources
from trailsift.operators.indices import IndexSet, pending_indices
from trailsift.plans import sql_views as sql
from trailsift.schemas import HOST_ACTION_KEY
from trailsift.sources import exports, pages
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.report import read_external_report, select_report_keys
from trailsift.stores.scratch import scratch_path


def scan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a JSON Lines dump into a typed, flattened table, excluding corrupt lines."""
    lines = Snapshot(spark, data_dir).restore_dump().lines()
    return tables.load_dump(lines, scratch_path(spark, "load"))


SCAN_LOGS_SQL = f"""
    WITH {sql.NUMBERED_DUMP_CTE}
    SELECT DISTINCT index_name, seq, {sql.DUMP_TIMESTAMP_SQL} AS ts, host_name, user_name, user_domain,
        if(regexp_full_match(json_extract(doc, '$.winlog.event_id')::TEXT, '-?[0-9]+|"[0-9]+"'),
            try_cast(doc ->> '$.winlog.event_id' AS INT), NULL) AS event_id,
        message
    FROM lines WHERE status = 'sound'
"""


def explode_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved result pages into one flattened row per hit."""
    hits = tables.load_pages(
        Snapshot(spark, data_dir).result_pages(), scratch_path(spark, "load")
    )
    return hits.drop("user_domain", "outcome")


EXPLODE_HITS_SQL = (
    f"WITH {sql.PAGES_CTE} SELECT DISTINCT * EXCLUDE (user_domain, outcome) FROM hits"
)


def isolate_failed_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a dump and return a status per index, so that only corrupt indices stay pending."""
    return tables.check_dump(
        Snapshot(spark, data_dir).export_lines(), scratch_path(spark, "check")
    )


ISOLATE_FAILED_INDICES_SQL = f"""
    WITH {sql.NUMBERED_DUMP_CTE}
    SELECT index_name, count(*) FILTER (status = 'sound') AS sound_lines,
        count(*) FILTER (status = 'corrupt') AS corrupt_lines,
        min(seq) FILTER (status = 'corrupt') AS first_corrupt_seq,
        if(corrupt_lines > 0, 'failed', 'done') AS index_status
    FROM lines GROUP BY index_name
"""


def union_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the account's documents from stored indices, dumps and saved pages into a flat table."""
    snapshot = Snapshot(spark, data_dir)
    events = union_sources(
        {
            "winlog_docs": snapshot.events(),
            "export_lines": exports.parse_lines(snapshot.export_lines()),
            "result_pages": pages.explode_hits(
                pages.parse_pages(snapshot.result_pages())
            ),
        }
    )
    return events.filter(is_account(DEFAULT_ACCOUNT)).select(
        "source_table", "index_name", "host_name", "user_domain", "outcome", "message"
    )


UNION_INDICES_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.NUMBERED_DUMP_CTE}, {sql.PAGES_CTE}
    SELECT source_table, index_name, host_name, user_domain, outcome, message
    FROM (
        SELECT 'winlog_docs' AS source_table, * FROM flat
        UNION ALL BY NAME SELECT 'export_lines' AS source_table, * FROM lines WHERE status = 'sound'
        UNION ALL BY NAME SELECT 'result_pages' AS source_table, * FROM hits
    )
    WHERE user_name = 'sa'
"""


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log table, deduplicating events that were delivered more than once."""
    documents = Snapshot(spark, data_dir).documents()
    return tables.clean_documents(documents, scratch_path(spark, "clean")).selectExpr(
        "index_name",
        "seq",
        "host.name AS host_name",
        "winlog.record_id",
        "ts",
        "message",
        "copies",
    )


DROP_RESENT_EVENTS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    keyed AS (
        SELECT *, if(host_name IS NULL OR record_id IS NULL OR ts IS NULL,
            json_array(index_name, seq), json_array(host_name, record_id, ts)) AS event
        FROM flat
    )
    SELECT index_name, seq, host_name, record_id, ts, message,
        count(*) OVER (PARTITION BY event) AS copies
    FROM keyed {sql.qualify_first_row("event", "ingested_at NULLS LAST, index_name, seq")}
"""


def merge_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge (host, action) keys from the prior report and the current run into the stored set."""
    snapshot = Snapshot(spark, data_dir)
    reported_keys = select_report_keys(
        read_external_report(spark, snapshot.restore_report())
    )
    pending = IndexSet(pending_indices(snapshot.catalog(), snapshot.ledger()))
    run_keys = extract_account_actions(
        pending.keep(snapshot.events()), DEFAULT_ACCOUNT
    ).select(*HOST_ACTION_KEY)
    return tables.update_seen_keys(reported_keys, run_keys, scratch_path(spark, "keys"))


MERGE_SEEN_KEYS_SQL = f"""
    WITH {sql.AUDIT_RUN_CTE}
    SELECT host_name, short_message,
        known.host_name IS NOT NULL AS in_history, found.host_name IS NOT NULL AS in_run
    FROM known FULL JOIN (SELECT DISTINCT host_name, short_message FROM run) found
        USING (host_name, short_message)
"""


def upsert_account_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account-host activity table from processed indices, then upsert pending ones."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "accounts")
    processed_indices = snapshot.catalog().join(
        snapshot.ledger(), "index_name", "left_semi"
    )
    tables.upsert_account_hosts(snapshot.events(), processed_indices, output_dir)
    return tables.upsert_account_hosts(
        snapshot.events(), snapshot.catalog(), output_dir
    )


UPSERT_ACCOUNT_HOSTS_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE},
    visits AS (
        SELECT *, index_name IN (FROM pending) AS is_new
        FROM flat SEMI JOIN index_catalog USING (index_name)
        WHERE user_name IS NOT NULL AND host_name IS NOT NULL
    )
    SELECT user_name, host_name, count(*) AS documents, min(ts) AS first_ts, max(ts) AS last_ts,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
    FROM visits GROUP BY user_name, host_name
"""
