"""Sessionize an account's activity per host from events that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from trailsift.functions.search import is_account, is_failure
from trailsift.functions.times import timestamp_literal
from trailsift.operators.extract import filter_not_null
from trailsift.operators.sessions import aggregate_activity_spans, merge_spans
from trailsift.stores.keyed_table import UpsertTable
from trailsift.stores.scratch import cached
from trailsift.streaming.runner import StreamJob

_PARTITION_COLUMNS = ["host_name"]
_KEY_COLUMNS = ["host_name", "start_ts"]
_SESSIONS_SCHEMA = """
    host_name string, start_ts timestamp_ntz, end_ts timestamp_ntz,
    documents bigint, failures bigint
"""


class AccountSessions(StreamJob):
    """Merges each micro-batch into the ``sessions`` table.

    ``session_window`` requires a watermark and drops events older than it. Here a late event
    still extends or merges adjacent stored sessions, which are then replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        account: str,
        output_dir: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(output_dir)
        self._account = account
        self._gap = gap
        self._sessions = UpsertTable(
            spark, f"{output_dir}/sessions", _SESSIONS_SCHEMA, _KEY_COLUMNS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        account_df = filter_not_null(
            stream_df.filter(is_account(self._account)), "host_name", "ts"
        )
        return account_df.select(*_PARTITION_COLUMNS, "ts", "outcome")

    def result(self) -> DataFrame:
        return self._sessions.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._sessions.batches:
            return
        counts = {"documents": count("*"), "failures": count_if(is_failure())}
        with cached(
            aggregate_activity_spans(batch_df, _PARTITION_COLUMNS, self._gap, **counts)
        ) as spans_df:
            min_start_ts = spans_df.agg(F.min("start_ts")).first()[0]
            if min_start_ts is None:
                return

            def filter_merge_candidates(stored_df: DataFrame) -> DataFrame:
                recent_df = stored_df.filter(
                    col("end_ts") >= timestamp_literal(min_start_ts) - lit(self._gap)
                )
                return recent_df.join(
                    spans_df.select(*_PARTITION_COLUMNS).distinct(),
                    _PARTITION_COLUMNS,
                    "left_semi",
                )

            existing_df = self._sessions.read(filter_merge_candidates)
            merged_df = merge_spans(
                spans_df.drop("cell").unionByName(existing_df),
                _PARTITION_COLUMNS,
                self._gap,
                [*counts],
            )
            self._sessions.upsert(batch_id, merged_df, removed=existing_df)
