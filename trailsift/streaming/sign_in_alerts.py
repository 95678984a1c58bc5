"""Alert when an account signs in to a host shortly after several failed attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from trailsift.analytics.sign_ins import (
    find_success_after_failures,
    get_sign_in_attempts,
)
from trailsift.functions.search import is_failure
from trailsift.functions.times import time_bucket
from trailsift.operators.joins import join_lookup
from trailsift.schemas import ACCOUNT_HOST_KEY, ARRIVAL_ORDER
from trailsift.stores import files
from trailsift.stores.keyed_table import UpsertTable
from trailsift.stores.scratch import cached
from trailsift.streaming.runner import StreamJob

_WEEK = timedelta(weeks=1)
_SIGN_IN_SCHEMA = "index_name string, seq bigint, user_name string, host_name string, ts timestamp_ntz"
_ATTEMPTS_SCHEMA = f"{_SIGN_IN_SCHEMA}, outcome string"
_ALERTS_SCHEMA = f"{_SIGN_IN_SCHEMA}, failures bigint, first_failure_ts timestamp_ntz"


class SignInAlerts(StreamJob):
    """Stores all sign-ins in ``attempts``, partitioned by week, and upserts into ``alerts``.

    A failure can arrive long after the success it preceded in event time. Each batch therefore
    re-evaluates successes, but only those close in time to its own attempts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        within: timedelta = timedelta(minutes=10),
        min_failures: int = 3,
    ):
        super().__init__(output_dir)
        self._within = within
        self._min_failures = min_failures
        self._attempts = f"{output_dir}/attempts"
        self._alerts = UpsertTable(
            spark, f"{output_dir}/alerts", _ALERTS_SCHEMA, ARRIVAL_ORDER
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_sign_in_attempts(stream_df)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._alerts.batches:
            return
        with cached(batch_df):
            if batch_df.isEmpty():
                return
            # A replayed batch is appended twice, which is safe: rows are deduplicated on read.
            attempts_df = batch_df.withColumn("week", time_bucket(col("ts"), _WEEK))
            attempts_df.write.mode("append").partitionBy("week").parquet(self._attempts)
            alerts_df = find_success_after_failures(
                self._around(batch_df), self._within, self._min_failures
            )
            self._alerts.upsert(batch_id, alerts_df)

    def _around(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored successes that the batch can affect and the failures preceding them.

        Time buckets are as wide as the lookback window. An attempt affects successes in its own
        bucket and the next, and those also depend on failures from one bucket earlier.
        """
        spark = batch_df.sparkSession
        ts = col("ts")
        margin = lit(2 * self._within)
        weeks = explode(
            sequence(time_bucket(ts - margin, _WEEK), time_bucket(ts + margin, _WEEK))
        )
        # Collects only one value per calendar week affected by the batch.
        paths = [
            f"{self._attempts}/week={week}"
            for (week,) in batch_df.select(weeks).distinct().collect()
        ]
        stored_df = spark.read.schema(_ATTEMPTS_SCHEMA).parquet(
            *(p for p in paths if files.exists(spark, p))
        )

        bucket = time_bucket(ts, self._within)
        affected_buckets_df = (
            batch_df.select(
                *ACCOUNT_HOST_KEY, ts, explode(lit([-1, 0, 1])).alias("step")
            )
            .groupBy(*ACCOUNT_HOST_KEY, (bucket + col("step")).alias("cell"))
            .agg((F.max("step") >= 0).alias("is_checked"))
        )
        candidates_df = join_lookup(
            stored_df.withColumn("cell", bucket),
            affected_buckets_df,
            [*ACCOUNT_HOST_KEY, "cell"],
        )
        return (
            candidates_df.filter(col("is_checked") | is_failure())
            .select(*stored_df.columns)
            .distinct()
        )
