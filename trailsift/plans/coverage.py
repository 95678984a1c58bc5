"""Query plans for audit coverage and progress."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import coverage
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.ledger import read_ledger


def count_matches_per_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account's documents per catalog index, flagging indices with no matches."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.count_matches_per_index(
        snapshot.events(), snapshot.catalog(), DEFAULT_ACCOUNT
    )


COUNT_MATCHES_PER_INDEX_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT index_name, count(seq) AS documents, count(*) FILTER (user_name = 'sa') AS matches,
        matches = 0 AS no_matches
    FROM index_catalog LEFT JOIN flat USING (index_name) GROUP BY index_name
"""


def backlog_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the account's documents that are in processed indices."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.backlog_progress(
        snapshot.events(), snapshot.catalog(), snapshot.ledger(), DEFAULT_ACCOUNT
    )


BACKLOG_PROGRESS_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.LEDGER_CTE}
    SELECT (SELECT count(*) FROM index_catalog) AS indices,
        (SELECT count(*) FROM pending) AS pending_indices, *,
        floor(1000 * processed_matches / nullif(matches, 0) + 0.5) / 10 AS percent_done
    FROM (
        SELECT count(*) AS matches,
            count(*) FILTER (index_name NOT IN (FROM pending)) AS processed_matches
        FROM own SEMI JOIN index_catalog USING (index_name)
    )
"""


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger and catalog, labelling each index done, pending, gone or unlisted."""
    snapshot = Snapshot(spark, data_dir)
    ledger = read_ledger(spark, snapshot.restore_ledger())
    return coverage.ledger_reconcile(snapshot.events(), snapshot.catalog(), ledger)


LEDGER_RECONCILE_SQL = f"""
    WITH {sql.LEDGER_CTE},
    mentions AS (
        SELECT index_name, 'ledger' AS place FROM ledger
        UNION ALL SELECT index_name, 'catalog' FROM index_catalog
        UNION ALL SELECT index_name, 'documents' FROM winlog_docs
    )
    SELECT index_name,
        if(bool_or(place = 'catalog'), if(bool_or(place = 'ledger'), 'done', 'pending'),
            if(bool_or(place = 'ledger'), 'gone', 'unlisted')) AS index_status,
        count(*) FILTER (place = 'ledger') AS ledger_entries,
        count(*) FILTER (place = 'documents') AS documents
    FROM mentions GROUP BY index_name
"""


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously reported, duplicate and new matches for each pending index."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.audit_run_summary(
        snapshot.events(),
        snapshot.catalog(),
        snapshot.ledger(),
        snapshot.prior_report(),
        DEFAULT_ACCOUNT,
    )


AUDIT_RUN_SUMMARY_SQL = f"""
    WITH {sql.AUDIT_RUN_CTE},
    reported AS (FROM unreported {sql.qualify_first_row("host_name, short_message")}),
    counts AS (
        SELECT index_name,
            (SELECT count(*) FROM run WHERE index_name = p.index_name) AS matches,
            (SELECT count(*) FROM unreported WHERE index_name = p.index_name) AS other_rows,
            (SELECT count(*) FROM reported WHERE index_name = p.index_name) AS new_rows
        FROM pending p
    )
    SELECT index_name, matches, matches - other_rows AS known_rows, new_rows,
        other_rows - new_rows AS repeated_rows
    FROM counts
"""
