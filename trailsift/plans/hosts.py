"""Query plans for the hosts on which the account was active."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import hosts
from trailsift.labels import DEFAULT_ACCOUNT, UNKNOWN
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot


def count_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hosts on which the account was active."""
    return hosts.count_hosts(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


COUNT_HOSTS_SQL = (
    f"WITH {sql.EVENTS_CTE} SELECT count(DISTINCT host_name) AS hosts FROM own"
)


def host_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that reports overcount because they appear under multiple host names."""
    return hosts.host_name_variants(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


HOST_NAME_VARIANTS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT machine, first(host_name ORDER BY uses DESC, host_name) AS usual_name,
        list(DISTINCT host_name ORDER BY host_name) AS spellings, count(*) AS documents,
        count(DISTINCT host_name) FILTER (user_name = 'sa') AS sa_spellings
    FROM (SELECT *, count(*) OVER (PARTITION BY host_name) AS uses FROM flat)
    WHERE machine IS NOT NULL GROUP BY machine HAVING count(DISTINCT host_name) >= 2
"""


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's share of events and its three most frequent actions on each host."""
    return hosts.host_profiles(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


HOST_PROFILES_SQL = f"""
    WITH {sql.EVENTS_CTE},
    uses AS (
        SELECT host_name, coalesce({sql.first_sentence("message")}, '') AS action, count(*) AS n,
            min(ts) AS earliest, max(ts) AS latest
        FROM own GROUP BY ALL
    )
    SELECT host_name, sum(n)::BIGINT AS sa_documents, sum(n) / min(total) AS sa_share,
        count(*) AS actions, list(action ORDER BY n DESC, action)[:3] AS top_actions,
        min(earliest) AS first_ts, max(latest) AS last_ts
    FROM uses JOIN (SELECT host_name, count(*) AS total FROM flat GROUP BY ALL) USING (host_name)
    GROUP BY host_name
"""


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines used by the account that have stopped sending logs."""
    snapshot = Snapshot(spark, data_dir)
    return hosts.find_silent_hosts(
        snapshot.events(), snapshot.prior_report(), DEFAULT_ACCOUNT
    )


SILENT_HOSTS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    watched AS (
        SELECT machine FROM own
        UNION SELECT {sql.machine("host_name")} FROM prior_report WHERE host_name <> '{UNKNOWN}'
    ),
    heard AS (
        SELECT machine, max(ts) AS last_ts,
            (SELECT epoch_us(max(ts)) FROM flat) - epoch_us(max(ts)) AS micros
        FROM watched LEFT JOIN flat USING (machine) WHERE machine IS NOT NULL GROUP BY machine
    )
    SELECT machine, last_ts, micros // 86400000000 AS silent_days
    FROM heard WHERE micros IS NULL OR micros > 7 * 86400000000
"""


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each host to another on which the account performed a similar set of actions."""
    return hosts.similar_hosts(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)
