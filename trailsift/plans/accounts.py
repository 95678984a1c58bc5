"""Query plans for account name variants, audit coverage gaps and shared account usage."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import accounts
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot


def account_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user names matching the account by token, counting hosts an exact match would miss."""
    return accounts.account_spellings(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


ACCOUNT_SPELLINGS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT user_name, count(*) AS documents, count(DISTINCT host_name) AS hosts,
        count(DISTINCT host_name) FILTER (
            host_name NOT IN (SELECT host_name FROM own WHERE host_name IS NOT NULL)
        ) AS missed_hosts
    FROM flat WHERE list_contains({sql.tokens("user_name")}, 'sa') GROUP BY user_name
"""


def account_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions that mention the account in ``message`` but have a null or different user."""
    return accounts.account_blind_spots(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


ACCOUNT_BLIND_SPOTS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    mentions AS (
        SELECT *, user_name IS NULL AS is_nameless FROM flat
        WHERE user_name IS DISTINCT FROM 'sa' AND list_contains({sql.tokens("message")}, 'sa')
    )
    SELECT host_name, short_message, count(*) AS documents,
        count(*) FILTER (is_nameless) AS no_user,
        EXISTS (
            FROM own_actions o WHERE o.host_name = m.host_name AND o.short_message = m.short_message
        ) AS also_audited
    FROM {sql.with_defaults("mentions")} m GROUP BY host_name, short_message
"""


def shared_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each shared account event to the other account last active on the same host."""
    return accounts.shared_account_attribution(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


SHARED_ACCOUNT_ATTRIBUTION_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT o.index_name, o.seq, o.host_name, o.ts, c.user_name AS previous_user, c.ts AS previous_ts
    FROM own o LEFT JOIN (FROM flat WHERE user_name NOT IN ('', '-', 'sa')) c
        ON c.host_name = o.host_name AND c.ts BETWEEN o.ts - INTERVAL 60 MINUTE AND o.ts
    {sql.qualify_first_row("o.index_name, o.seq", "c.ts DESC, c.user_name")}
"""


def concurrent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that were active on multiple machines within a 10-minute window."""
    return accounts.concurrent_hosts(Snapshot(spark, data_dir).events())


CONCURRENT_HOSTS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    visits AS (SELECT DISTINCT user_name, machine, ts FROM flat WHERE machine IS NOT NULL),
    spreads AS (
        SELECT a.user_name, a.machine, a.ts, count(DISTINCT b.machine) AS spread
        FROM visits a JOIN visits b
            ON a.user_name = b.user_name AND b.ts BETWEEN a.ts - INTERVAL 10 MINUTE AND a.ts
        GROUP BY ALL
    )
    SELECT user_name, max(spread) AS peak_machines, first(ts ORDER BY spread DESC, ts) AS peak_ts,
        count(DISTINCT machine) AS all_machines
    FROM spreads GROUP BY user_name HAVING peak_machines >= 2
"""
