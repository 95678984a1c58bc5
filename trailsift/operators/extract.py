"""Transform nested documents into flat events and report rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, when

from trailsift.functions.search import all_of, is_account
from trailsift.functions.text import first_sentence
from trailsift.labels import UNKNOWN
from trailsift.schemas import ARRIVAL_ORDER, EVENT_FIELDS, REPORT_COLUMNS


def flatten(
    documents: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Select each dotted path as a named column. Schema pruning skips unused nested fields."""
    return documents.selectExpr(*fields.values()).toDF(*fields)


def nest_events(events: DataFrame) -> DataFrame:
    """Convert flat events back to nested documents; the inverse of ``flatten``."""
    return events.selectExpr(
        *(name for name, path in EVENT_FIELDS.items() if name == path),
        "named_struct('name', host_name) AS host",
        """named_struct('event_id', event_id, 'record_id', record_id, 'event_data', named_struct(
            'SubjectUserName', user_name, 'SubjectDomainName', user_domain,
            'WorkstationName', workstation)) AS winlog""",
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(all_of(map(isnotnull, columns)))


def extract_lenient(events: DataFrame) -> DataFrame:
    """Fill a missing host, user or message with its default, and add ``short_message``.

    Filter first: a predicate on a filled column can no longer be pushed down to the scan.
    """
    filled = events.fillna({"host_name": UNKNOWN, "user_name": UNKNOWN, "message": ""})
    return filled.withColumn("short_message", first_sentence("message"))


def extract_strict(events: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Keep the events that have every required field, and add ``short_message``."""
    return filter_not_null(events, *required_fields).withColumn(
        "short_message", first_sentence("message")
    )


def find_strict_rejects(events: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Return the events rejected by ``extract_strict``, with the paths of their missing fields."""
    missing_paths = [
        when(col(name).isNull(), EVENT_FIELDS[name]) for name in required_fields
    ]
    rejected = events.filter(" OR ".join(f"{name} IS NULL" for name in required_fields))
    return rejected.select(
        *ARRIVAL_ORDER, concat_ws(",", *missing_paths).alias("missing_fields")
    )


def extract_account_actions(events: DataFrame, account: str) -> DataFrame:
    """Return the account's events with defaults filled in and ``short_message`` added."""
    return extract_lenient(events.filter(is_account(account)))


def select_report_columns(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_COLUMNS)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources by column name, adding ``source_table``. Missing columns become null."""
    tagged_dfs = [
        df.withColumn("source_table", lit(name)) for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
