"""Count an account's events per host and hour, with very late events counted separately."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from trailsift.functions.search import is_account, is_failure
from trailsift.functions.times import floor_time, timestamp_literal
from trailsift.labels import UNKNOWN
from trailsift.operators.extract import filter_not_null
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores.keyed_table import UpsertTable
from trailsift.stores.parts import PartStore
from trailsift.stores.scratch import cached
from trailsift.streaming.runner import StreamJob

_KEY_COLUMNS = ["host_name", "hour_start"]
_COUNT_COLUMNS = ["documents", "failures", "late_documents"]
_HOURLY_SCHEMA = """
    host_name string, hour_start timestamp_ntz,
    documents bigint, failures bigint, late_documents bigint
"""
_LATE_ROWS_SCHEMA = """
    index_name string, seq bigint, host_name string,
    ts timestamp_ntz, ingested_at timestamp_ntz, outcome string
"""


class HourlyActivity(StreamJob):
    """Aggregates each micro-batch into the ``hours`` table and writes late events to ``late_rows``.

    A watermark would drop events depending on arrival order. Lateness is instead determined by
    comparing event time with ingestion time, and any hour can still be updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        account: str,
        output_dir: str,
        late_after: timedelta = timedelta(hours=24),
    ):
        super().__init__(output_dir)
        self._account = account
        self._late_after = late_after
        self._hours = UpsertTable(
            spark, f"{output_dir}/hours", _HOURLY_SCHEMA, _KEY_COLUMNS
        )
        self._late = PartStore(spark, f"{output_dir}/late_rows", "batch_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        account_df = filter_not_null(
            stream_df.filter(is_account(self._account)), "ts"
        ).fillna({"host_name": UNKNOWN})
        is_late = (col("ingested_at") > col("ts") + lit(self._late_after)).eqNullSafe(
            True
        )
        events_df = account_df.select(
            *ARRIVAL_ORDER, "host_name", "ts", "ingested_at", "outcome"
        )
        return events_df.withColumn("is_late", is_late)

    def result(self) -> DataFrame:
        return self._hours.read()

    def late_rows(self) -> DataFrame:
        return self._late.read_parquet(_LATE_ROWS_SCHEMA).drop("batch_no")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_id not in self._late:
                with self._late.publishing(batch_id) as path:
                    batch_df.filter("is_late").drop("is_late").write.parquet(path)
            if batch_id not in self._hours.batches:
                self._add_counts(batch_df, batch_id)

    def _add_counts(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_start = floor_time(col("ts"), timedelta(hours=1))
        min_hour_start = batch_df.agg(F.min(hour_start)).first()[0]
        if min_hour_start is None:
            return
        is_on_time = ~col("is_late")
        batch_counts_df = batch_df.groupBy(
            "host_name", hour_start.alias("hour_start")
        ).agg(
            count_if(is_on_time).alias("documents"),
            count_if(is_on_time & is_failure()).alias("failures"),
            count_if("is_late").alias("late_documents"),
        )

        def filter_affected_hours(stored_df: DataFrame) -> DataFrame:
            recent_df = stored_df.filter(
                col("hour_start") >= timestamp_literal(min_hour_start)
            )
            return recent_df.join(batch_counts_df, _KEY_COLUMNS, "left_semi")

        grouped = batch_counts_df.unionByName(
            self._hours.read(filter_affected_hours)
        ).groupBy(*_KEY_COLUMNS)
        self._hours.upsert(
            batch_id, grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
