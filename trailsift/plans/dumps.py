"""Query plans for auditing raw server dumps, with one document per line and no envelope."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics.hosts import host_summary
from trailsift.functions.search import is_account
from trailsift.jobs import audit, progress, reports, tables
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.documents import read_logs
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path
from trailsift.streaming.dump_audit import DumpAudit
from trailsift.streaming.runner import stream_reader


def audit_loaded_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dump into a table, run the host inventory and audit, and return the host summary."""
    dump = Snapshot(spark, data_dir).restore_bare_dump()
    output_dir = scratch_path(spark, "audit")
    tables.load_dump(dump.lines(), output_dir, has_copies=False)

    logs = read_logs(spark, f"{output_dir}/logs")
    reports.host_inventory(logs.events, logs.indices, DEFAULT_ACCOUNT, output_dir)
    job = audit.Audit(spark, output_dir)
    account_filter = is_account(DEFAULT_ACCOUNT)
    audit.audit_actions(
        job, logs.events, logs.indices, account_filter, faults=logs.faults
    )
    return host_summary(logs.events, DEFAULT_ACCOUNT)


AUDIT_LOADED_DUMP_SQL = f"""
    WITH {sql.BARE_DUMP_CTE}
    SELECT row_number() OVER (ORDER BY min((index_name, seq))) AS host_no, host_name,
        count(*) AS documents, count(DISTINCT short_message) AS actions,
        min({sql.DUMP_TIMESTAMP_SQL}) AS first_ts, max({sql.DUMP_TIMESTAMP_SQL}) AS last_ts
    FROM {sql.with_defaults("lines WHERE status = 'sound' AND user_name = 'sa' AND host_name IS NOT NULL")}
    GROUP BY host_name
"""


def stream_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming dump files and report the account's new actions with document counts."""
    snapshot = Snapshot(spark, data_dir)
    job = DumpAudit(
        spark, DEFAULT_ACCOUNT, scratch_path(spark, "stream"), snapshot.restore_report()
    )
    return job.run(snapshot.restore_bare_dump().read(stream_reader(spark)))


STREAM_DUMP_AUDIT_SQL = f"""
    WITH {sql.BARE_DUMP_CTE}, {sql.KNOWN_KEYS_CTE}
    SELECT {sql.REPORT_COLUMNS}, count(*) OVER (PARTITION BY host_name, short_message) AS documents
    FROM {sql.with_defaults("lines WHERE status = 'sound' AND user_name = 'sa'")}
    ANTI JOIN known USING (host_name, short_message)
    {sql.qualify_first_row("host_name, short_message")}
"""


def audit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dump once and return each index's status, failure reason, match and row counts."""
    dump = Snapshot(spark, data_dir).restore_bare_dump()
    account_filter = is_account(DEFAULT_ACCOUNT)
    job = audit.Audit(spark, scratch_path(spark, "audit"))
    audit.audit_dump(job, dump, account_filter)
    return progress.get_index_progress(job, dump.indices(), dump.events, account_filter)


AUDIT_PROGRESS_SQL = f"""
    WITH {sql.BARE_DUMP_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY seq) AS line_no FROM lines
    ),
    indices AS (
        SELECT index_name, count(*) FILTER (status = 'sound' AND user_name = 'sa') AS matches,
            count(*) FILTER (status = 'corrupt') AS corrupt_lines,
            min(line_no) FILTER (status = 'corrupt') AS first_line,
            first(json_type(doc) ORDER BY line_no) FILTER (status = 'corrupt') AS first_type
        FROM numbered GROUP BY index_name
    ),
    reported AS (
        FROM {sql.with_defaults("lines WHERE user_name = 'sa'")}
        SEMI JOIN (FROM indices WHERE corrupt_lines = 0) USING (index_name)
        {sql.qualify_first_row("host_name, short_message")}
    )
    SELECT index_name, if(corrupt_lines > 0, 'failed', 'done') AS index_status, matches,
        (SELECT count(*) FROM reported WHERE index_name = i.index_name) AS new_rows,
        1::BIGINT AS attempts,
        format('corrupt lines: {{}}; the first, line {{}}, {{}}', corrupt_lines, first_line,
            if(first_type = 'OBJECT', 'has no object as host, winlog or event_data',
                'is not one JSON object')) AS fault
    FROM indices i
"""
