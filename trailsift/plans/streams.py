"""Plans that run the streaming jobs until all of a snapshot's files are processed."""

from pyspark.sql import DataFrame, SparkSession

from trailsift import schemas
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.operators.extract import flatten
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path
from trailsift.streaming.account_sessions import AccountSessions
from trailsift.streaming.export_ingest import ExportIngest
from trailsift.streaming.host_inventory import HostInventory
from trailsift.streaming.hourly_activity import HourlyActivity
from trailsift.streaming.new_actions import NewActions
from trailsift.streaming.runner import read_file_stream
from trailsift.streaming.sign_in_alerts import SignInAlerts


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = Snapshot(spark, data_dir).path_of("winlog_docs")
    return flatten(read_file_stream(spark, path, schemas.DOCUMENTS_SCHEMA))


def stream_new_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new (host, action) pair for the account once, as documents arrive."""
    prior_report_path = Snapshot(spark, data_dir).restore_report()
    job = NewActions(
        spark, DEFAULT_ACCOUNT, scratch_path(spark, "stream"), prior_report_path
    )
    return job.run(_read_event_stream(spark, data_dir))


STREAM_NEW_ACTIONS_SQL = f"""
    WITH {sql.EVENTS_CTE}, {sql.KNOWN_KEYS_CTE}
    SELECT {sql.REPORT_COLUMNS} FROM own_actions ANTI JOIN known USING (host_name, short_message)
    {sql.qualify_first_row("host_name, short_message")}
"""


def stream_host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the account's hosts, with its latest action on each."""
    job = HostInventory(spark, DEFAULT_ACCOUNT, scratch_path(spark, "stream"))
    return job.run(_read_event_stream(spark, data_dir))


STREAM_HOST_INVENTORY_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT host_name, count(*) AS documents, min(ts) AS first_ts, max(ts) AS last_ts,
        last(short_message ORDER BY ts NULLS FIRST, index_name, seq) AS last_action
    FROM {sql.with_defaults("own WHERE host_name IS NOT NULL")} GROUP BY host_name
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account's events per host and hour, with a separate count for late arrivals."""
    job = HourlyActivity(spark, DEFAULT_ACCOUNT, scratch_path(spark, "stream"))
    return job.run(_read_event_stream(spark, data_dir))


STREAM_HOURLY_ACTIVITY_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT host_name, date_trunc('hour', ts) AS hour_start,
        count(*) FILTER (NOT is_late) AS documents,
        count(*) FILTER (NOT is_late AND outcome = 'failure') AS failures,
        count(*) FILTER (is_late) AS late_documents
    FROM (
        SELECT *, coalesce(ingested_at > ts + INTERVAL 24 HOUR, false) AS is_late FROM own_actions
    )
    WHERE ts IS NOT NULL GROUP BY ALL
"""


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the account's events per host, handling out-of-order arrival."""
    job = AccountSessions(spark, DEFAULT_ACCOUNT, scratch_path(spark, "stream"))
    return job.run(_read_event_stream(spark, data_dir))


STREAM_ACCOUNT_SESSIONS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    marked AS (
        SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
        FROM own WHERE host_name IS NOT NULL AND ts IS NOT NULL
        WINDOW w AS (PARTITION BY host_name ORDER BY ts)
    )
    SELECT host_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS documents,
        count(*) FILTER (outcome = 'failure') AS failures
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host_name ORDER BY ts) AS n FROM marked)
    GROUP BY host_name, n
"""


def stream_failures_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on successful sign-ins that closely follow several failed attempts."""
    job = SignInAlerts(spark, scratch_path(spark, "stream"))
    return job.run(_read_event_stream(spark, data_dir))


STREAM_FAILURES_THEN_SUCCESS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    attempts AS (SELECT DISTINCT * FROM flat WHERE workstation IS NOT NULL)
    SELECT s.index_name, s.seq, user_name, host_name, s.ts,
        count(*) AS failures, min(f.ts) AS first_failure_ts
    FROM attempts s JOIN attempts f USING (user_name, host_name)
    WHERE s.outcome = 'success' AND f.outcome = 'failure'
        AND f.ts BETWEEN s.ts - INTERVAL 10 MINUTE AND s.ts
    GROUP BY ALL HAVING count(*) >= 3
"""


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump files as they arrive and count the loaded and quarantined lines per index."""
    path = Snapshot(spark, data_dir).path_of("export_lines")
    job = ExportIngest(spark, DEFAULT_ACCOUNT, scratch_path(spark, "stream"))
    return job.run(read_file_stream(spark, path, schemas.EXPORT_LINES_SCHEMA))


STREAM_EXPORT_INGEST_SQL = f"""
    WITH {sql.NUMBERED_DUMP_CTE}
    SELECT index_name, count(DISTINCT seq) FILTER (status = 'sound') AS loaded,
        count(DISTINCT seq) FILTER (status = 'corrupt') AS quarantined,
        count(DISTINCT seq) FILTER (status = 'sound' AND user_name = 'sa') AS sa_documents,
        max(seq) AS last_seq
    FROM lines WHERE status <> 'blank' GROUP BY index_name
"""
