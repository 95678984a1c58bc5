"""Host analytics for an account: name variants, activity profiles, inactivity and similarity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from trailsift.functions.search import is_account
from trailsift.functions.text import action_key, extract_action, machine_of
from trailsift.labels import UNKNOWN
from trailsift.operators.extract import filter_not_null
from trailsift.operators.ordered import with_global_row_number
from trailsift.operators.similarity.peers import find_nearest_peers
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores.scratch import materialize


def count_hosts(events: DataFrame, account: str) -> DataFrame:
    """Return one row with the exact number of distinct hosts on which the account was active."""
    return events.filter(is_account(account)).agg(
        count_distinct("host_name").alias("hosts")
    )


def host_summary(events: DataFrame, account: str) -> DataFrame:
    """Summarize the account's activity per host, numbering hosts in order of first appearance."""
    account_events = filter_not_null(events.filter(is_account(account)), "host_name")
    hosts = account_events.groupBy("host_name").agg(
        count("*").alias("documents"),
        count_distinct(extract_action("message")).alias("actions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(struct(*ARRIVAL_ORDER)).alias("arrival"),
    )
    return with_global_row_number(hosts, ["arrival"]).selectExpr(
        "position AS host_no", *hosts.columns[:-1]
    )


def host_name_variants(events: DataFrame, account: str) -> DataFrame:
    """Find machines that appear under more than one host name spelling."""
    host_counts = events.groupBy("host_name").agg(
        count("*").alias("documents"), bool_or(is_account(account)).alias("has_account")
    )
    machines = filter_not_null(
        host_counts.withColumn("machine", machine_of("host_name")), "machine"
    )
    variants = machines.groupBy("machine").agg(
        min_by("host_name", struct(-col("documents"), "host_name")).alias("usual_name"),
        sort_array(collect_list("host_name")).alias("spellings"),
        F.sum("documents").alias("documents"),
        count_if("has_account").alias("sa_spellings"),
    )
    return variants.filter(size("spellings") >= 2)


def host_profiles(events: DataFrame, account: str, top: int = 3) -> DataFrame:
    """Return the account's share of events and its most frequent actions on each of its hosts."""
    valid_events = filter_not_null(events, "host_name")
    account_events = valid_events.filter(is_account(account))
    actions = account_events.groupBy(
        "host_name", extract_action("message").alias("action")
    ).agg(
        count("*").alias("documents"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    actions = materialize(actions, "host-actions")
    account_totals = actions.groupBy("host_name").agg(
        F.sum("documents").alias("sa_documents"),
        count("*").alias("actions"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    # Spark also applies the row-number limit before the shuffle, so busy hosts do not cause skew.
    frequency_window = Window.partitionBy("host_name").orderBy(
        desc("documents"), "action"
    )
    ranked_actions = sort_array(collect_list(struct("place", "action")))
    top_actions = (
        actions.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= top)
        .groupBy("host_name")
        .agg(ranked_actions["action"].alias("top_actions"))
    )
    host_totals = valid_events.groupBy("host_name").count()
    profiles = account_totals.join(top_actions, "host_name").join(
        host_totals, "host_name"
    )
    share = (col("sa_documents") / col("count")).alias("sa_share")
    return profiles.select(
        "host_name",
        "sa_documents",
        share,
        "actions",
        "top_actions",
        "first_ts",
        "last_ts",
    )


def find_silent_hosts(
    events: DataFrame,
    report: DataFrame,
    account: str,
    max_inactivity: timedelta = timedelta(days=7),
) -> DataFrame:
    """Find the account's machines, from the logs or the report, that have stopped sending events."""
    logged_hosts = events.groupBy("host_name").agg(
        F.max("ts").alias("last_ts"), bool_or(is_account(account)).alias("is_watched")
    )
    reported_hosts = report.filter(col("host_name") != UNKNOWN)
    reported_hosts = reported_hosts.select("host_name", lit(True).alias("is_watched"))
    machines = (
        logged_hosts.unionByName(reported_hosts, allowMissingColumns=True)
        .groupBy(machine_of("host_name").alias("machine"))
        .agg(
            F.max("last_ts").alias("last_ts"), bool_or("is_watched").alias("is_watched")
        )
        .filter("is_watched AND machine IS NOT NULL")
        .withColumn("silent_for", events.agg(F.max("ts")).scalar() - col("last_ts"))
    )
    silent_machines = machines.filter(
        isnull("last_ts") | (col("silent_for") > lit(max_inactivity))
    )
    return silent_machines.selectExpr(
        "machine", "last_ts", "silent_for div INTERVAL 1 DAY AS silent_days"
    )


def similar_hosts(events: DataFrame, account: str, threshold: float = 0.5) -> DataFrame:
    """Find each host's approximate nearest neighbour by the set of actions the account performed.

    Every host that has a peer with similarity of at least ``threshold`` is matched to its most
    similar peer, or to one within 0.1 of that similarity.
    """
    account_events = filter_not_null(
        events.filter(is_account(account)), "host_name", "message"
    )
    host_actions = (
        account_events.select("host_name", action_key("message"))
        .toDF("set_id", "item")
        .distinct()
    )
    return find_nearest_peers(host_actions, threshold).toDF(
        "host_name", "peer_name", "similarity"
    )
