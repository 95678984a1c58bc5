"""Query plans for analysing account actions and parsing their messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import actions, context, messages
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot

LATER_PERIOD_START = datetime(2024, 3, 4)


def rare_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account's actions that occur on at most three hosts across the fleet."""
    return actions.rare_actions(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


RARE_ACTIONS_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT action_key, list(DISTINCT host_name ORDER BY host_name) AS host_names,
        count(*) AS documents, count(*) FILTER (user_name = 'sa') AS sa_documents
    FROM flat WHERE host_name IS NOT NULL AND message IS NOT NULL
    GROUP BY action_key HAVING len(host_names) <= 3 AND sa_documents > 0
"""


def action_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two periods to find which actions the account began, stopped or kept per host."""
    events = Snapshot(spark, data_dir).events()
    return actions.action_changes(events, DEFAULT_ACCOUNT, LATER_PERIOD_START)


ACTION_CHANGES_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT host_name, short_message,
        count(*) FILTER (ts < TIMESTAMP '{LATER_PERIOD_START}') AS earlier_rows,
        count(*) - earlier_rows AS later_rows,
        if(earlier_rows = 0, 'began', if(later_rows = 0, 'stopped', 'kept')) AS change_kind,
        sum(earlier_rows) OVER (PARTITION BY host_name) = 0 AS new_host,
        sum(earlier_rows) OVER (PARTITION BY short_message) = 0 AS new_action
    FROM own_actions WHERE ts IS NOT NULL GROUP BY host_name, short_message
"""


def action_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask numbers and addresses to group actions into templates, counting the variants of each."""
    return actions.action_templates(Snapshot(spark, data_dir).events())


ACTION_TEMPLATES_SQL = f"""
    WITH {sql.EVENTS_CTE},
    masked AS (
        SELECT host_name, {sql.first_sentence("message")} AS short_message,
            regexp_replace(message, '0x[0-9A-Fa-f]+|[0-9]+([.][0-9]+)*', '#', 'g') AS text
        FROM flat WHERE message IS NOT NULL
    )
    SELECT {sql.action_key("text")} AS template_text, count(*) AS documents,
        count(DISTINCT host_name) AS hosts, count(DISTINCT short_message) AS variants,
        min(short_message) AS example_action
    FROM masked GROUP BY ALL
"""


def action_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate actions into families by Jaccard similarity of their words."""
    return actions.action_families(Snapshot(spark, data_dir).events())


ACTION_FAMILIES_SQL = rf"""
    WITH RECURSIVE {sql.EVENTS_CTE},
    action_keys AS (
        SELECT action_key, count(*) AS documents,
            list_sort(list_distinct(regexp_extract_all(action_key, '\pL+'))) AS words
        FROM flat WHERE message IS NOT NULL GROUP BY action_key
    ),
    wordings AS (
        SELECT words, min(action_key) AS id FROM action_keys WHERE len(words) > 0 GROUP BY words
    ),
    alike AS MATERIALIZED (
        SELECT a.id AS src, b.id AS dst FROM wordings a JOIN wordings b
        ON 17 * len(list_intersect(a.words, b.words)) >= 7 * (len(a.words) + len(b.words))
    ),
    chains AS (FROM alike UNION SELECT c.src, a.dst FROM chains c JOIN alike a ON a.src = c.dst)
    SELECT action_key, coalesce(smallest, action_key) AS family_name,
        count(*) OVER (PARTITION BY family_name) AS family_size, documents
    FROM action_keys LEFT JOIN wordings USING (words)
    LEFT JOIN (SELECT src AS id, min(dst) AS smallest FROM chains GROUP BY src) USING (id)
"""


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the account's consecutive actions on the same host."""
    return actions.action_transitions(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


ACTION_TRANSITIONS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    steps AS (
        SELECT host_name, lag(action_key) OVER w AS from_action, action_key AS to_action
        FROM (SELECT DISTINCT * FROM own)
        WHERE host_name IS NOT NULL AND ts IS NOT NULL AND message IS NOT NULL
        WINDOW w AS (PARTITION BY host_name ORDER BY ts, index_name, seq)
        QUALIFY ts <= lag(ts) OVER w + INTERVAL 30 MINUTE
    )
    SELECT from_action, to_action, count(*) AS transitions, count(DISTINCT host_name) AS hosts,
        transitions / sum(transitions) OVER (PARTITION BY from_action) AS from_share
    FROM steps GROUP BY from_action, to_action
"""


def new_action_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise other accounts' activity around the account's first use of each action per host."""
    return context.new_action_context(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


NEW_ACTION_CONTEXT_SQL = f"""
    WITH {sql.EVENTS_CTE},
    debuts AS (
        SELECT host_name, short_message, min(ts) AS first_ts
        FROM {sql.with_defaults("own WHERE host_name IS NOT NULL AND ts IS NOT NULL")} GROUP BY ALL
    ),
    nearby AS (
        SELECT d.host_name, short_message, first_ts, user_name, count(ts) AS n,
            count(*) FILTER (outcome = 'failure') AS failures
        FROM debuts d LEFT JOIN (FROM flat WHERE user_name <> 'sa') e ON e.host_name = d.host_name
            AND ts BETWEEN first_ts - INTERVAL 5 MINUTE AND first_ts + INTERVAL 5 MINUTE
        GROUP BY ALL
    )
    SELECT host_name, short_message, first_ts, sum(n)::BIGINT AS nearby_rows,
        sum(failures)::BIGINT AS nearby_failures, count(user_name) AS nearby_accounts,
        first(user_name ORDER BY n DESC, user_name) AS busiest_account
    FROM nearby GROUP BY ALL
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five events for each of the account's actions."""
    return actions.review_sample(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key-value lines of the account's messages into one row per field."""
    return messages.message_fields(Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT)


MESSAGE_FIELDS_SQL = f"""
    WITH {sql.EVENTS_CTE},
    lines AS (
        SELECT index_name, seq, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
        FROM (SELECT DISTINCT index_name, seq, string_split(message, chr(10)) AS parts FROM own)
    ),
    headings AS (
        SELECT index_name, seq, line_no, trim(line, {sql.WHITESPACE_SQL}) AS heading FROM lines
        WHERE NOT starts_with(line, chr(9)) AND ends_with(heading, ':')
    )
    SELECT index_name, seq, line_no, left(heading, -1) AS section_name,
        trim(split_part(line, ':', 1), {sql.WHITESPACE_SQL}) AS field_label,
        trim(substr(line, instr(line, ':') + 1), {sql.WHITESPACE_SQL}) AS field_value
    FROM lines ASOF LEFT JOIN headings USING (index_name, seq, line_no)
    WHERE starts_with(line, chr(9)) AND contains(line, ':')
"""


def source_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract IPv4 addresses from the account's messages, with counts and first/last seen times."""
    return messages.source_addresses(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


SOURCE_ADDRESSES_SQL = f"""
    WITH {sql.EVENTS_CTE},
    runs AS (
        SELECT *, unnest(list_distinct(
            [trim(run, '.') FOR run IN regexp_extract_all(message, '[0-9.]+')]
        )) AS address
        FROM own
    )
    SELECT address, count(*) AS documents, count(*) FILTER (outcome = 'failure') AS failures,
        count(DISTINCT host_name) AS hosts, min(ts) AS first_ts, max(ts) AS last_ts
    FROM runs
    WHERE regexp_full_match(address, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}')
        AND list_max(try_cast(string_split(address, '.') AS INT[])) <= 255
    GROUP BY address
"""
