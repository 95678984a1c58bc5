"""Account analytics: domain users, account name variants and shared account usage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    stack,
    struct,
    when,
)

from trailsift.functions.search import is_account, match, term
from trailsift.functions.text import machine_of
from trailsift.functions.times import ONE_MICROSECOND
from trailsift.operators.dedup import keep_first
from trailsift.operators.extract import extract_lenient, filter_not_null
from trailsift.operators.joins import join_lookup, prefilter_by_time_range
from trailsift.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from trailsift.operators.sessions import aggregate_activity_spans, merge_spans
from trailsift.schemas import ARRIVAL_ORDER, HOST_ACTION_KEY
from trailsift.stores.scratch import materialize


def domain_users(events: DataFrame, domain: str) -> DataFrame:
    """Return the distinct users with at least one event in the domain."""
    domain_events_df = events.filter(term("user_domain", domain))
    return filter_not_null(domain_events_df, "user_name").select("user_name").distinct()


def domain_user_actions(events: DataFrame, domain: str) -> DataFrame:
    """Return each domain user's actions per host, in any domain, with first and last timestamps.

    Spark pushes the join below the aggregation if the materialized users are small enough to
    broadcast. Either way, partial aggregation combines duplicates before messages are shuffled.
    """
    users_df = materialize(domain_users(events, domain), "domain-users")
    keys = ["user_name", *HOST_ACTION_KEY]
    actions_df = extract_lenient(filter_not_null(events, "user_name")).select(
        *keys, *ARRIVAL_ORDER, "message", "ts"
    )
    deduplicated_df = keep_first(
        actions_df, keys, first_ts=F.min("ts"), last_ts=F.max("ts")
    ).drop("seq", "ts")
    return join_lookup(deduplicated_df, users_df, ["user_name"], "left_semi")


def account_spellings(events: DataFrame, account: str) -> DataFrame:
    """Return user names that match the account by token, counting hosts an exact match misses."""
    matched_df = events.filter(is_account(account, by_word=True))
    host_counts_df = materialize(
        matched_df.groupBy("user_name", "host_name").count(), "spellings"
    )
    audited_hosts_df = host_counts_df.filter(is_account(account)).select(
        "host_name", lit(True).alias("is_audited")
    )
    return (
        join_lookup(host_counts_df, audited_hosts_df, ["host_name"], "left")
        .groupBy("user_name")
        .agg(
            F.sum("count").alias("documents"),
            count("host_name").alias("hosts"),
            count_if(isnotnull("host_name") & isnull("is_audited")).alias(
                "missed_hosts"
            ),
        )
    )


def account_blind_spots(events: DataFrame, account: str) -> DataFrame:
    """Return actions whose message mentions the account but whose ``user_name`` does not match."""
    flagged_df = events.filter(
        is_account(account) | match("message", account)
    ).withColumns(
        {"is_own": col("user_name").eqNullSafe(account), "no_user": isnull("user_name")}
    )
    by_host_action = extract_lenient(flagged_df).groupBy(*HOST_ACTION_KEY)
    return by_host_action.agg(
        count_if(~col("is_own")).alias("documents"),
        count_if("no_user").alias("no_user"),
        bool_or("is_own").alias("also_audited"),
    ).filter("documents > 0")


def shared_account_attribution(
    events: DataFrame, account: str, look_back: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Attribute each event of a shared account to the other account last active on that host.

    The as-of join runs as a single time-ordered pass over each host's distinct timestamps.
    """
    account_events_df = events.filter(is_account(account)).select(
        *ARRIVAL_ORDER, "host_name", "ts"
    )
    user_events_df = filter_not_null(events, "host_name", "ts").filter(
        ~col("user_name").isin("", "-")
    )
    user_events_df = prefilter_by_time_range(
        user_events_df,
        account_events_df,
        ["host_name"],
        before=look_back,
        after=timedelta(0),
    )
    timeline_df = user_events_df.groupBy("host_name", "ts").agg(
        F.min(nullif("user_name", lit(account))).alias("other_user"),
        bool_or(is_account(account)).alias("is_asked"),
    )
    other_user_event = when(isnotnull("other_user"), struct("ts", "other_user"))
    attributions_df = (
        with_running_aggregates(
            timeline_df, ["host_name"], ["ts"], latest=running_max(other_user_event)
        )
        .filter(col("is_asked") & (col("latest.ts") >= col("ts") - lit(look_back)))
        .select("host_name", "ts", "latest.other_user", "latest.ts")
        .toDF("host_name", "ts", "previous_user", "previous_ts")
    )
    return join_lookup(
        account_events_df.distinct(), attributions_df, ["host_name", "ts"], "left"
    )


def concurrent_hosts(
    events: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return accounts that were active on two or more machines in a window of length ``within``.

    A session on a machine stays open for ``within`` after its last event. A running sum over
    session starts (+1) and ends (-1) then gives the concurrent machine count at each timestamp.
    """
    activity_df = events.select(
        "user_name", machine_of("host_name").alias("machine"), "ts"
    )
    keys = ["user_name", "machine"]
    sessions_df = merge_spans(
        aggregate_activity_spans(
            filter_not_null(activity_df, *keys, "ts"), keys, within
        ),
        keys,
        within,
    )
    is_first_session = expr(
        "start_ts = min(start_ts) OVER (PARTITION BY user_name, machine)"
    )
    sessions_df = sessions_df.withColumn("new_machines", is_first_session.cast("int"))
    expiry_ts = col("end_ts") + lit(within + ONE_MICROSECOND)
    deltas_df = sessions_df.select(
        "user_name",
        stack(lit(2), "start_ts", lit(1), "new_machines", expiry_ts, lit(-1), lit(0)),
    ).toDF("user_name", "ts", "change", "new_machines")
    net_deltas_df = deltas_df.groupBy("user_name", "ts").agg(
        F.sum("change").alias("change"), F.sum("new_machines").alias("new_machines")
    )
    concurrency_df = with_running_aggregates(
        net_deltas_df, ["user_name"], ["ts"], machines=running_sum(col("change"))
    )
    peaks_df = concurrency_df.groupBy("user_name").agg(
        F.max("machines").alias("peak_machines"),
        min_by("ts", struct(-col("machines"), "ts")).alias("peak_ts"),
        F.sum("new_machines").alias("all_machines"),
    )
    return peaks_df.filter("peak_machines >= 2")
