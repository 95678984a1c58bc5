"""Plans that filter documents with search-engine-style term and match queries."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.functions.search import is_account
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.operators.saved_searches import run_searches
from trailsift.plans import sql_views as sql
from trailsift.sources.snapshot import Snapshot

_RESULT_COLUMNS = ("index_name", "seq", "host_name", "user_name", "message")


def filter_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents whose user name exactly matches the account."""
    return (
        Snapshot(spark, data_dir)
        .events()
        .filter(is_account(DEFAULT_ACCOUNT))
        .select(*_RESULT_COLUMNS)
    )


FILTER_TERM_SQL = f"WITH {sql.EVENTS_CTE} SELECT {', '.join(_RESULT_COLUMNS)} FROM own"


def filter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents whose user name contains the account as a token, ignoring case."""
    events = Snapshot(spark, data_dir).events()
    return events.filter(is_account(DEFAULT_ACCOUNT, by_word=True)).select(
        *_RESULT_COLUMNS
    )


FILTER_MATCH_SQL = f"""
    WITH {sql.EVENTS_CTE}
    SELECT {", ".join(_RESULT_COLUMNS)} FROM flat WHERE list_contains({sql.tokens("user_name")}, 'sa')
"""


def match_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match each saved search."""
    snapshot = Snapshot(spark, data_dir)
    return run_searches(snapshot.events(), snapshot.search_clauses())


FILTER_ALL_SQL = f"""
    WITH {sql.EVENTS_CTE},
    clauses AS (
        SELECT *, {sql.tokens("query_text")} AS words,
            count(*) OVER (PARTITION BY search_id) AS required
        FROM (SELECT DISTINCT * FROM search_clauses)
    ),
    texts AS (
        SELECT DISTINCT index_name, seq, host_name,
            unnest(['message', 'outcome', 'host.name', 'winlog.event_data.SubjectUserName',
                'winlog.event_data.SubjectDomainName', 'winlog.event_data.WorkstationName'
            ]) AS field_path,
            unnest([message, outcome, host_name, user_name, user_domain, workstation]) AS text
        FROM flat
    ),
    fields AS MATERIALIZED (SELECT *, {sql.tokens("text")} AS tokens FROM texts)
    SELECT search_id, index_name, seq, host_name
    FROM fields JOIN clauses USING (field_path)
    WHERE CASE clause_kind WHEN 'term' THEN text = query_text
        WHEN 'match' THEN list_has_any(tokens, words) END
    GROUP BY ALL HAVING count(*) = min(required)
"""
