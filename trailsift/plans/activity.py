"""Query plans for account activity over time."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import activity
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot


def activity_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and first and last timestamps per account, host and action."""
    return activity.activity_times(Snapshot(spark, data_dir).events())


ACTIVITY_TIMES_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT user_name, host_name, short_message,
        min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS documents
    FROM {sql.with_defaults("flat")} GROUP BY ALL
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the account's activity by day, host and action, with subtotals at each level."""
    return activity.activity_rollup(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


ACTIVITY_ROLLUP_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT (3 - bit_count(grouping(event_day, host_name, short_message)))::INT AS detail_level,
        event_day, host_name, short_message, count(*) AS documents,
        count(*) FILTER (outcome = 'failure') AS failures,
        count(DISTINCT host_name) AS hosts, count(DISTINCT short_message) AS actions
    FROM (SELECT *, ts::DATE AS event_day FROM own_actions WHERE ts IS NOT NULL)
    GROUP BY ROLLUP (event_day, host_name, short_message) HAVING count(*) > 0
"""


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise events per account and host, returning each session's first and last action."""
    return activity.activity_sessions(Snapshot(spark, data_dir).events())


ACTIVITY_SESSIONS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    marked AS (
        SELECT *, coalesce({sql.first_sentence("message")}, '') AS action,
            coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens
        FROM flat WHERE user_name IS NOT NULL AND host_name IS NOT NULL AND ts IS NOT NULL
        WINDOW w AS (PARTITION BY user_name, host_name ORDER BY ts)
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY user_name, host_name ORDER BY ts) AS session_no
        FROM marked
    )
    SELECT user_name, host_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS documents,
        count(DISTINCT action) AS actions,
        first(action ORDER BY ts, index_name, seq) AS first_action,
        last(action ORDER BY ts, index_name, seq) AS last_action
    FROM numbered GROUP BY user_name, host_name, session_no
"""


def off_hours_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hourly histogram and share of activity outside business hours."""
    return activity.off_hours_activity(Snapshot(spark, data_dir).events())


OFF_HOURS_ACTIVITY_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT user_name, count(*) AS documents,
        [{", ".join(f"count(*) FILTER (hour(ts) = {hour})" for hour in range(24))}] AS by_hour,
        list_position(by_hour, list_max(by_hour)) - 1 AS peak_hour,
        avg(is_off::INT) AS off_hours_share,
        count(DISTINCT host_name) FILTER (is_off) AS off_hours_hosts
    FROM (SELECT *, isodow(ts) > 5 OR hour(ts) < 8 OR hour(ts) >= 18 AS is_off FROM flat)
    WHERE user_name IS NOT NULL AND ts IS NOT NULL GROUP BY user_name
"""


def host_discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account's active, rolling 7-day, new and cumulative hosts per day."""
    return activity.host_discovery_curve(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


HOST_DISCOVERY_CURVE_SQL = f"""
    WITH {sql.EVENTS_CTE},
    visits AS (
        SELECT DISTINCT host_name, ts::DATE AS seen,
            min(ts::DATE) OVER (PARTITION BY host_name) AS first_seen
        FROM own WHERE host_name IS NOT NULL AND ts IS NOT NULL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS event_day
        FROM visits
    )
    SELECT event_day, count(DISTINCT host_name) FILTER (seen = event_day) AS active_hosts,
        count(DISTINCT host_name) FILTER (seen > event_day - 7) AS week_hosts,
        count(DISTINCT host_name) FILTER (first_seen = event_day) AS new_hosts,
        count(DISTINCT host_name) AS known_hosts
    FROM calendar JOIN visits ON seen <= event_day GROUP BY event_day
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume spikes per account and host against the trailing 14-day average."""
    return activity.volume_spikes(Snapshot(spark, data_dir).events())


VOLUME_SPIKES_SQL = f"""
    WITH {sql.EVENTS_CTE},
    daily AS (
        SELECT user_name, host_name, ts::DATE AS event_day, count(*) AS documents FROM flat
        WHERE user_name IS NOT NULL AND host_name IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    )
    SELECT d.user_name, d.host_name, d.event_day, d.documents,
        coalesce(sum(e.documents), 0) / 14 AS usual_documents
    FROM daily d LEFT JOIN daily e ON e.user_name = d.user_name AND e.host_name = d.host_name
        AND e.event_day BETWEEN d.event_day - 14 AND d.event_day - 1
    WHERE d.documents >= 20 AND d.event_day >= (SELECT min(event_day) + 14 FROM daily)
    GROUP BY ALL HAVING 14 * d.documents > 5 * coalesce(sum(e.documents), 0)
"""
