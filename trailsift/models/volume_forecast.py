"""Forecast each machine's daily event count as its recent level times its weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from trailsift.functions.text import machine_of
from trailsift.operators.extract import filter_not_null
from trailsift.stores.scratch import materialize

# Exponential decay factor: the weight of a week relative to the following week.
_DECAY = 0.8

# Shrinkage constant. At this event count, a machine's weekly seasonality has the same weight as
# the fleet's, and its last week has the same weight as its smoothed level.
_SUFFICIENT_EVENT_COUNT = 2000.0


def daily_volume_forecast(events: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Forecast ``days`` days from ``start`` using earlier events, alongside the actual counts."""
    valid_events = filter_not_null(
        events.withColumn("machine", machine_of("host_name")), "machine", "ts"
    )
    daily = valid_events.groupBy("machine", to_date("ts").alias("event_day"))
    daily = materialize(daily.agg(count("*").alias("documents")), "daily-counts")
    forecasts = _forecast(daily.filter(col("event_day") < lit(start)), start, days)
    with_actuals = forecasts.join(daily, ["machine", "event_day"], "left").fillna(
        {"documents": 0}
    )
    return with_actuals.select(
        "machine", "event_day", "documents", "expected_documents"
    )


def _forecast(history: DataFrame, start: date, days: int) -> DataFrame:
    weeks_ago = floor((datediff(lit(start), "event_day") - 1) / 7)
    weighted_count = col("documents") * F.pow(lit(_DECAY), weeks_ago)

    def sum_by_weekday() -> Column:
        weekday_counts = [
            when(F.weekday("event_day") == day, weighted_count).otherwise(0.0)
            for day in range(7)
        ]
        return array(*map(F.sum, weekday_counts))

    # Weeks without events count as zero, starting from the machine's first week.
    total_weight = (1 - F.pow(lit(_DECAY), F.max(weeks_ago) + 1)) / (1 - _DECAY)
    machine_stats = history.groupBy("machine").agg(
        F.sum(weighted_count).alias("total"),
        sum_by_weekday().alias("by_weekday"),
        (F.sum(weighted_count) / total_weight).alias("usual_week"),
        F.sum(when(weeks_ago == 0, col("documents")).otherwise(0)).alias("last_week"),
    )
    fleet_stats = history.agg(
        struct(
            F.sum(weighted_count).alias("total"), sum_by_weekday().alias("by_weekday")
        )
    )
    horizon = sequence(lit(start), lit(start + timedelta(days - 1)))
    machine_days = machine_stats.withColumn("fleet", fleet_stats.scalar()).withColumn(
        "event_day", explode(horizon)
    )

    weekday = F.weekday("event_day")
    fleet_share = try_divide(col("fleet.by_weekday")[weekday], "fleet.total")
    weekday_share = (
        col("by_weekday")[weekday] + _SUFFICIENT_EVENT_COUNT * fleet_share
    ) / (col("total") + _SUFFICIENT_EVENT_COUNT)
    baseline = col("usual_week")
    level = baseline + (col("last_week") - baseline) * baseline / (
        baseline + _SUFFICIENT_EVENT_COUNT
    )
    expected = coalesce(level * weekday_share, lit(0.0))
    return machine_days.select(
        "machine", "event_day", F.round(expected, 6).alias("expected_documents")
    )
