"""Maintenance plans for audit ledger repair and log table retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trailsift.functions.search import is_account
from trailsift.jobs import repair, retention
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.documents import write_documents
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.audit import AuditStore
from trailsift.stores.index_table import IndexTable
from trailsift.stores.ledger import read_ledger
from trailsift.stores.scratch import scratch_path

RETENTION_CUTOFF = datetime(2024, 3, 1)


def repair_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each ledger index as confirmed, unverifiable, or reopened due to unreported actions."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "audit")
    audit_store = AuditStore(
        spark, output_dir, snapshot.restore_report(), snapshot.restore_ledger()
    )
    return repair.repair_ledger(
        audit_store, snapshot.events(), is_account(DEFAULT_ACCOUNT)
    )


REPAIR_LEDGER_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE}, {sql.KNOWN_KEYS_CTE},
    counts AS (
        SELECT index_name, count(found.host_name) AS pairs,
            pairs - count(known.host_name) AS unreported_pairs
        FROM (SELECT DISTINCT * FROM ledger)
        LEFT JOIN (SELECT DISTINCT index_name, host_name, short_message FROM own_actions) found
            USING (index_name)
        LEFT JOIN known USING (host_name, short_message)
        GROUP BY index_name
    )
    SELECT index_name,
        CASE WHEN index_name NOT IN (SELECT index_name FROM flat) THEN 'unverifiable'
            WHEN unreported_pairs > 0 THEN 'reopened' ELSE 'confirmed' END AS index_status,
        pairs, unreported_pairs
    FROM counts
"""


def retire_audited_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each index as kept, overdue, or retired (dropped after archiving the account's rows)."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "retention")
    table = IndexTable(spark, f"{output_dir}/logs")
    write_documents(snapshot.documents(), table.path)
    ledger = read_ledger(spark, snapshot.restore_ledger())
    return retention.retire_indices(
        table, ledger, DEFAULT_ACCOUNT, RETENTION_CUTOFF, output_dir
    )


RETIRE_AUDITED_INDICES_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE},
    indices AS (
        SELECT index_name, max(greatest(ts, ingested_at)) AS last_seen, count(*) AS all_rows,
            count(*) FILTER (user_name = 'sa') AS own_rows, index_name IN (FROM ledger) AS audited
        FROM flat GROUP BY index_name
    )
    SELECT index_name,
        if(last_seen < TIMESTAMP '{RETENTION_CUTOFF}',
            if(audited, 'retired', 'overdue'), 'kept') AS index_status,
        last_seen, if(index_status = 'retired', 0, all_rows) AS live_rows,
        if(index_status = 'retired', own_rows, 0) AS archived_rows,
        all_rows - live_rows - archived_rows AS dropped_rows
    FROM indices
"""
