"""Time-based activity analytics: rollups, sessions, off-hours activity and volume spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from trailsift.functions.search import is_account, is_failure
from trailsift.functions.text import extract_action
from trailsift.functions.times import is_office_hours
from trailsift.operators.extract import (
    extract_account_actions,
    extract_lenient,
    filter_not_null,
)
from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import running_sum, with_running_aggregates
from trailsift.operators.sessions import aggregate_activity_spans, with_session_start
from trailsift.schemas import ACCOUNT_HOST_KEY, ARRIVAL_ORDER, HOST_ACTION_KEY
from trailsift.stores.scratch import materialize


def activity_times(events: DataFrame) -> DataFrame:
    """Return the first and last timestamps and the event count per account, host and action."""
    return (
        extract_lenient(events)
        .groupBy("user_name", *HOST_ACTION_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("documents"),
        )
    )


def activity_rollup(events: DataFrame, account: str) -> DataFrame:
    """Roll up the account's events by day, host and action; ``detail_level`` 0 is the grand total."""
    actions_df = extract_account_actions(filter_not_null(events, "ts"), account)
    daily_counts_df = actions_df.groupBy(
        to_date("ts").alias("event_day"), *HOST_ACTION_KEY
    ).agg(count("*").alias("documents"), count_if(is_failure()).alias("failures"))
    rollup_df = daily_counts_df.rollup("event_day", *HOST_ACTION_KEY).agg(
        (3 - bit_count(grouping_id())).alias("detail_level"),
        F.sum("documents").alias("documents"),
        F.sum("failures").alias("failures"),
        count_distinct("host_name").alias("hosts"),
        count_distinct("short_message").alias("actions"),
    )
    return rollup_df.select(
        "detail_level", *(c for c in rollup_df.columns if c != "detail_level")
    )


def activity_sessions(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize events per account and host, using ``gap`` as the inactivity timeout.

    Events are scanned once and pre-aggregated to one row per action and time bucket.
    """
    actions_df = filter_not_null(events, *ACCOUNT_HOST_KEY, "ts").withColumn(
        "action", extract_action("message")
    )
    sort_key = struct("ts", *ARRIVAL_ORDER)
    aggregations = {
        "documents": count("*"),
        "first": F.min(sort_key),
        "last": F.max(sort_key),
    }
    action_spans_df = materialize(
        aggregate_activity_spans(
            actions_df, [*ACCOUNT_HOST_KEY, "action"], gap, **aggregations
        ),
        "uses",
    )
    bucket_keys = [*ACCOUNT_HOST_KEY, "cell"]
    span_bounds = F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    spans_df = with_session_start(
        action_spans_df.groupBy(*bucket_keys).agg(*span_bounds), ACCOUNT_HOST_KEY, gap
    )
    sessionized_df = join_lookup(
        action_spans_df, spans_df.select(*bucket_keys, "session_ts"), bucket_keys
    )
    return sessionized_df.groupBy(
        *ACCOUNT_HOST_KEY, col("session_ts").alias("start_ts")
    ).agg(
        F.max("end_ts").alias("end_ts"),
        F.sum("documents").alias("documents"),
        count_distinct("action").alias("actions"),
        min_by("action", "first").alias("first_action"),
        max_by("action", "last").alias("last_action"),
    )


def off_hours_activity(events: DataFrame) -> DataFrame:
    """Return each account's event counts by hour of day and the share outside office hours."""
    is_off_hours = ~is_office_hours(col("ts"))
    counts = filter_not_null(events, "user_name", "ts").groupBy(
        "user_name", when(is_off_hours, col("host_name")).alias("off_hours_host")
    )
    counts = counts.agg(
        count("*").alias("documents"),
        count_if(is_off_hours).alias("off_hours"),
        *(count_if(F.hour("ts") == hour).alias(f"hour_{hour}") for hour in range(24)),
    )
    hourly_counts = array(*(F.sum(f"hour_{hour}") for hour in range(24)))
    return counts.groupBy("user_name").agg(
        F.sum("documents").alias("documents"),
        hourly_counts.alias("by_hour"),
        (array_position(hourly_counts, array_max(hourly_counts)) - 1)
        .cast("int")
        .alias("peak_hour"),
        (F.sum("off_hours") / F.sum("documents")).alias("off_hours_share"),
        count("off_hours_host").alias("off_hours_hosts"),
    )


def host_discovery_curve(events: DataFrame, account: str) -> DataFrame:
    """Return the account's daily, rolling 7-day and cumulative host counts per calendar day."""
    account_events_df = filter_not_null(
        events.filter(is_account(account)), "host_name", "ts"
    )
    event_day = col("event_day")
    host_days_df = account_events_df.select(
        "host_name", to_date("ts").alias("event_day")
    ).distinct()
    # Each host has one row per day here, so busy hosts do not skew the window.
    host_window = Window.partitionBy("host_name").orderBy(event_day)
    # Each active day adds the host to the rolling count for seven days, or until its next active day.
    active_days_df = host_days_df.select(
        event_day,
        lag(event_day).over(host_window).isNull().alias("is_new"),
        least(datediff(lead(event_day).over(host_window), event_day), lit(7)).alias(
            "days_counted"
        ),
    )
    active_days_df = materialize(
        active_days_df.groupBy(*active_days_df.columns).count(), "visit-days"
    )
    exploded_df = active_days_df.withColumn(
        "age", explode(expr("sequence(0, days_counted - 1)"))
    )
    daily_counts_df = exploded_df.groupBy(
        date_add(event_day, "age").alias("event_day")
    ).agg(
        expr("sum(count) FILTER (WHERE age = 0)").alias("active_hosts"),
        F.sum("count").alias("week_hosts"),
        expr("sum(count) FILTER (WHERE age = 0 AND is_new)").alias("new_hosts"),
    )
    date_spine_df = active_days_df.agg(
        explode(sequence(F.min(event_day), F.max(event_day))).alias("event_day")
    )
    curve_df = date_spine_df.join(daily_counts_df, "event_day", "left").fillna(0)
    return with_running_aggregates(
        curve_df, [], ["event_day"], known_hosts=running_sum(col("new_hosts"))
    )


def volume_spikes(
    events: DataFrame, history_days: int = 14, min_documents: int = 20, factor: int = 5
) -> DataFrame:
    """Return days when an account's volume on a host exceeds ``factor`` times its trailing average."""
    dated_events_df = filter_not_null(events, *ACCOUNT_HOST_KEY, "ts").withColumn(
        "event_day", to_date("ts")
    )
    daily_counts_df = dated_events_df.groupBy(*ACCOUNT_HOST_KEY, "event_day").agg(
        count("*").alias("documents")
    )
    # Each account-host pair has one row per day here, so busy pairs do not skew the window.
    account_host_window = Window.partitionBy(*ACCOUNT_HOST_KEY).orderBy(
        unix_date("event_day")
    )
    trailing_sum = F.sum("documents").over(
        account_host_window.rangeBetween(-history_days, -1)
    )
    first_day = dated_events_df.agg(F.min("event_day")).scalar()
    spikes_df = daily_counts_df.withColumn(
        "history", coalesce(trailing_sum, lit(0))
    ).filter(
        (col("documents") >= min_documents)
        & (col("documents") * history_days > col("history") * factor)
        & (datediff("event_day", first_day) >= history_days)
    )
    return spikes_df.select(
        *daily_counts_df.columns,
        (col("history") / history_days).alias("usual_documents"),
    )
