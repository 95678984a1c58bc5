"""Other activity on a host around the time an account first performed an action there."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit, stack, struct, when

from trailsift.functions.search import is_account, is_failure
from trailsift.functions.times import ONE_MICROSECOND
from trailsift.operators.extract import extract_account_actions, filter_not_null
from trailsift.operators.joins import join_lookup, prefilter_by_time_range
from trailsift.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from trailsift.operators.ranges import aggregate_covering_ranges
from trailsift.schemas import HOST_ACTION_KEY
from trailsift.stores.scratch import materialize


def new_action_context(
    events: DataFrame, account: str, reach: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Summarize other accounts' host activity within ``reach`` of each action's first occurrence.

    A busy host has many first occurrences and many events near each, so a range join is avoided.
    Instead, each host's first-seen times are numbered in order, and every other account
    contributes the ranges of those numbers over which its count of nearby events is constant.
    """
    valid_events = filter_not_null(events, "user_name", "host_name", "ts")
    first_seen = (
        extract_account_actions(valid_events, account)
        .groupBy(*HOST_ACTION_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    first_seen = materialize(first_seen, "debuts")
    other_events = prefilter_by_time_range(
        valid_events.filter(~is_account(account)),
        first_seen,
        ["host_name"],
        reach,
        reach,
    )
    timeline = materialize(
        _number_first_seen_times(first_seen, other_events, reach), "timeline"
    )
    nearby_stats = aggregate_covering_ranges(
        timeline.filter("user_name IS NULL").select("host_name", "ts", "point"),
        _constant_count_ranges(timeline.filter("user_name IS NOT NULL")),
        ["host_name"],
        nearby_rows=F.sum,
        nearby_failures=F.sum,
        nearby_accounts=F.sum,
        busiest=F.min,
    )
    count_cols = ["nearby_rows", "nearby_failures", "nearby_accounts"]
    return join_lookup(
        first_seen, nearby_stats.fillna(0, count_cols), ["host_name", "ts"]
    ).select(
        *HOST_ACTION_KEY,
        col("ts").alias("first_ts"),
        *count_cols,
        col("busiest.user_name").alias("busiest_account"),
    )


def _number_first_seen_times(
    first_seen: DataFrame, other_events: DataFrame, reach: timedelta
) -> DataFrame:
    """Build a timeline of first-seen times and the boundaries of each event's ``reach`` window.

    First-seen rows have a null ``user_name``. ``point`` is the running count of the host's
    distinct first-seen times, including the current row.
    """
    window_start = col("ts") - lit(reach)
    window_end = col("ts") + lit(reach + ONE_MICROSECOND)
    boundaries = other_events.select(
        "host_name",
        "user_name",
        is_failure().alias("is_failure"),
        stack(lit(2), window_start, lit(1), window_end, lit(-1)).alias("ts", "change"),
    )
    timeline = boundaries.unionByName(
        first_seen.select("host_name", "ts"), allowMissingColumns=True
    )
    timeline = timeline.groupBy("host_name", "ts", "user_name").agg(
        F.sum("change").alias("rows"),
        F.sum(when(col("is_failure"), col("change")).otherwise(0)).alias("failures"),
    )
    order_by = ["ts", asc_nulls_last("user_name")]
    is_first_seen = isnull("user_name").cast("int")
    return with_running_aggregates(
        timeline, ["host_name"], order_by, point=running_sum(is_first_seen)
    )


def _constant_count_ranges(deltas: DataFrame) -> DataFrame:
    """Return the ``point`` ranges with constant nearby-event counts, per host and account."""
    net_deltas = deltas.groupBy(
        "host_name", "user_name", (col("point") + 1).alias("high")
    )
    net_deltas = net_deltas.agg(
        F.sum("rows").alias("rows"), F.sum("failures").alias("failures")
    )
    ranges = with_running_aggregates(
        net_deltas.filter("rows <> 0 OR failures <> 0"),
        ["host_name", "user_name"],
        ["high"],
        low=running_max(col("high"), includes_own_row=False),
        nearby_rows=running_sum(col("rows"), includes_own_row=False),
        nearby_failures=running_sum(col("failures"), includes_own_row=False),
    )
    return ranges.filter("nearby_rows > 0").withColumns(
        {"nearby_accounts": lit(1), "busiest": struct(-col("nearby_rows"), "user_name")}
    )
