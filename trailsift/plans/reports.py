"""Plans for the host report, the domain reports and the spreadsheet export."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs import reports
from trailsift.labels import DEFAULT_ACCOUNT, DEFAULT_DOMAIN
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text report lines listing each host where the account was active, with a total."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "hosts")
    return reports.host_inventory(
        snapshot.events(), snapshot.catalog(), DEFAULT_ACCOUNT, output_dir
    )


HOST_INVENTORY_SQL = f"""
    WITH {sql.EVENTS_CTE},
    hosts AS (
        SELECT * FROM own SEMI JOIN index_catalog USING (index_name)
        WHERE host_name IS NOT NULL {sql.qualify_first_row("host_name")}
    )
    {sql.host_report("hosts")}
"""


def domain_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users in the domain."""
    events = Snapshot(spark, data_dir).events()
    return reports.list_domain_users(
        events, DEFAULT_DOMAIN, scratch_path(spark, "domain")
    )


DOMAIN_USERS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT DISTINCT user_name FROM flat WHERE user_domain = 'sa' AND user_name IS NOT NULL
"""


def domain_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the domain users' distinct actions and their timestamps to CSV and read them back."""
    events = Snapshot(spark, data_dir).events()
    return reports.report_domain_actions(
        events, DEFAULT_DOMAIN, scratch_path(spark, "domain")
    )


DOMAIN_USER_ACTIONS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    theirs AS (FROM flat WHERE user_name IN (SELECT user_name FROM flat WHERE user_domain = 'sa'))
    SELECT user_name, host_name, short_message,
        first(index_name ORDER BY index_name, seq) AS index_name,
        first(message ORDER BY index_name, seq) AS message,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM {sql.with_defaults("theirs")} GROUP BY ALL
"""


def export_sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account's events in arrival order to spreadsheet-sized files and read them back."""
    events = Snapshot(spark, data_dir).events()
    return reports.export_sheets(events, DEFAULT_ACCOUNT, scratch_path(spark, "export"))


EXPORT_SHEET_REPORT_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT (place // 10000 + 1)::INT AS sheet_no, (place % 10000 + 1)::INT AS row_no,
        {sql.REPORT_COLUMNS}
    FROM (SELECT *, row_number() OVER (ORDER BY index_name, seq) - 1 AS place FROM own_actions)
"""
