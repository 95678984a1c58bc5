"""Graph analysis of remote sign-ins between hosts."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import sign_ins
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot

_SIGN_IN_EDGES_CTE = f"""
    {sql.EVENTS_CTE},
    links AS MATERIALIZED (
        SELECT DISTINCT {sql.machine("workstation")} AS src, machine AS dst, ts
        FROM flat WHERE outcome = 'success' AND src <> dst
    ),
    used AS (SELECT machine, min(ts) AS first_ts FROM own WHERE machine IS NOT NULL GROUP BY ALL)
"""


def find_connected_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sign-in graph's connected components and count the account's hosts in each."""
    return sign_ins.linked_host_groups(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


LINKED_HOST_GROUPS_SQL = f"""
    WITH RECURSIVE {_SIGN_IN_EDGES_CTE},
    both_ways AS MATERIALIZED (
        SELECT DISTINCT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM links
    ),
    chains AS (FROM both_ways UNION SELECT c.a, e.b FROM chains c JOIN both_ways e ON e.a = c.b)
    SELECT a AS machine, min(b) AS group_name, count(*) AS group_size,
        count(used.machine) AS sa_machines
    FROM chains LEFT JOIN used ON used.machine = b GROUP BY a
"""


def find_reachable_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts reachable from the account's hosts, with the earliest exposure time of each."""
    return sign_ins.exposure_spread(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


EXPOSURE_SPREAD_SQL = f"""
    WITH RECURSIVE {_SIGN_IN_EDGES_CTE},
    exposures AS (
        SELECT machine, first_ts AS since FROM used WHERE first_ts IS NOT NULL
        UNION SELECT dst, ts FROM exposures JOIN links ON src = machine AND ts >= since
    )
    SELECT machine, min(since) AS exposed_at, min(first_ts) AS first_sa_ts
    FROM exposures LEFT JOIN used USING (machine) GROUP BY machine
"""


def find_shortest_paths_to_account_hosts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count the sign-in hops from each host to the nearest host where the account is used."""
    return sign_ins.paths_to_account_hosts(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


PATHS_TO_ACCOUNT_HOSTS_SQL = f"""
    WITH RECURSIVE {_SIGN_IN_EDGES_CTE},
    routes (machine, hops, nearest_target) USING KEY (machine) AS (
        SELECT machine, 0, machine FROM used
        UNION ALL
        SELECT src, min(hops) + 1, min(nearest_target) FROM routes JOIN links ON dst = machine
        WHERE src NOT IN (SELECT machine FROM recurring.routes) GROUP BY src
    )
    FROM routes
"""


def rank_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by their centrality as destinations of remote sign-ins."""
    return sign_ins.host_rank(Snapshot(spark, data_dir).events())


def account_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the account's remote sign-ins by source host, to show where its users work from."""
    return sign_ins.account_origins(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


ACCOUNT_ORIGINS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {sql.machine("workstation")} AS origin,
        count(*) FILTER (outcome = 'success') AS accepted,
        count(*) FILTER (outcome = 'failure') AS refused,
        count(DISTINCT machine) AS machines_tried,
        count(DISTINCT machine) FILTER (outcome = 'success') AS machines_reached,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM own WHERE origin <> machine GROUP BY origin
"""
