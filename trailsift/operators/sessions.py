"""Sessionization of events by a maximum inactivity gap.

Events are pre-aggregated into time buckets as wide as the gap, since all events in such a bucket
belong to the same session. The window function runs only over the buckets, so its partition size
is bounded by the time range rather than by the number of events per key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trailsift.functions.times import time_bucket


def aggregate_activity_spans(
    events: DataFrame, keys: Sequence[str], gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Return one span per key and time bucket (``cell``), from ``start_ts`` to ``end_ts``."""
    return events.groupBy(*keys, time_bucket(col("ts"), gap).alias("cell")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_ts``, the start time of each span's session. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (col("start_ts") > prev_max_end + lit(gap))
    flagged = spans.withColumn("session_ts", when(is_new_session, col("start_ts")))
    return flagged.withColumn("session_ts", F.max("session_ts").over(window))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge spans that are at most ``gap`` apart into sessions, summing their ``count_cols``."""
    sessions = with_session_start(spans, keys, gap).groupBy(*keys, "session_ts")
    merged = sessions.agg(
        F.max("end_ts").alias("end_ts"), *(F.sum(c).alias(c) for c in count_cols)
    )
    return merged.withColumnRenamed("session_ts", "start_ts")
