"""Sign-in analytics: the graph of remote sign-ins between machines, and brute-force detection."""

import operator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, struct, when

from trailsift.functions.search import is_account, is_failure, is_success
from trailsift.functions.text import machine_of
from trailsift.functions.times import ONE_MICROSECOND
from trailsift.operators import graph
from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import running_sum, with_running_aggregates
from trailsift.schemas import ACCOUNT_HOST_KEY, ARRIVAL_ORDER
from trailsift.stores.scratch import materialize


def get_remote_sign_ins(events: DataFrame) -> DataFrame:
    """Return successful sign-ins as edges from machine ``src`` to a different machine ``dst``."""
    edges = filter_not_null(events.filter(is_success()), "workstation").select(
        machine_of("workstation").alias("src"),
        machine_of("host_name").alias("dst"),
        "ts",
    )
    return edges.filter("src <> dst")


def _get_account_machines(events: DataFrame, account: str) -> DataFrame:
    events_by_machine = events.filter(is_account(account)).groupBy(
        machine_of("host_name").alias("node")
    )
    return filter_not_null(events_by_machine.agg(F.min("ts").alias("first_ts")), "node")


def linked_host_groups(events: DataFrame, account: str) -> DataFrame:
    """Find the sign-in graph's connected components and count the account's machines in each."""
    components = materialize(
        graph.connected_components(get_remote_sign_ins(events)), "groups"
    )
    account_machines = _get_account_machines(events, account).select(
        "node", lit(True).alias("is_used")
    )
    component_counts = components.join(account_machines, "node", "left").groupBy(
        "component"
    )
    component_counts = component_counts.agg(count("*"), count("is_used"))
    return join_lookup(components, component_counts, ["component"]).toDF(
        "machine", "group_name", "group_size", "sa_machines"
    )


def exposure_spread(events: DataFrame, account: str) -> DataFrame:
    """Return when each machine is first reachable from the account's machines via time-ordered sign-ins."""

    def make_temporal_edge(start_ts: Column, end_ts: Column) -> Column:
        return struct(start_ts.alias("departs"), end_ts.alias("arrives"))

    valid_events = filter_not_null(events, "ts")
    source_nodes = materialize(_get_account_machines(valid_events, account), "origins")
    reachable = graph.propagate_minimum(
        source_nodes.toDF("node", "value"),
        get_remote_sign_ins(valid_events).withColumn(
            "step", make_temporal_edge(col("ts"), col("ts"))
        ),
        passed_on=lambda exposed_at, edge: when(
            exposed_at <= edge.departs, edge.arrives
        ),
        in_series=lambda a, b: when(
            a.arrives <= b.departs, make_temporal_edge(a.departs, b.arrives)
        ),
    )
    return reachable.join(source_nodes, "node", "left").toDF(
        "machine", "exposed_at", "first_sa_ts"
    )


def paths_to_account_hosts(events: DataFrame, account: str) -> DataFrame:
    """Return the shortest path length, in sign-ins, from each machine to one the account uses."""

    def make_path(hops: Column, target: Column) -> Column:
        return struct(hops.alias("hops"), target.alias("nearest_target"))

    shortest_paths = graph.propagate_minimum(
        _get_account_machines(events, account).withColumn(
            "value", make_path(lit(0), col("node"))
        ),
        get_remote_sign_ins(events).selectExpr("dst AS src", "src AS dst", "1 AS step"),
        passed_on=lambda path, hops: make_path(path.hops + hops, path.nearest_target),
        in_series=operator.add,
    )
    return shortest_paths.select(col("node").alias("machine"), "value.*")


def host_rank(events: DataFrame) -> DataFrame:
    """Compute the PageRank of each machine in the sign-in graph."""
    ranks = graph.page_rank(get_remote_sign_ins(events))
    return ranks.toDF("machine", "rank_score", "in_links", "out_links")


def account_origins(events: DataFrame, account: str) -> DataFrame:
    """Summarize the account's successful and failed remote sign-ins by source machine."""
    attempts = events.filter(is_account(account)).withColumns(
        {"origin": machine_of("workstation"), "target": machine_of("host_name")}
    )
    edge_stats = attempts.filter("origin <> target").groupBy("origin", "target")
    edge_stats = edge_stats.agg(
        count_if(is_success()).alias("accepted"),
        count_if(is_failure()).alias("refused"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return edge_stats.groupBy("origin").agg(
        F.sum("accepted").alias("accepted"),
        F.sum("refused").alias("refused"),
        count("*").alias("machines_tried"),
        count_if(col("accepted") > 0).alias("machines_reached"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def get_sign_in_attempts(events: DataFrame) -> DataFrame:
    """Return successful and failed sign-ins with a non-null account, host and timestamp."""
    attempts = filter_not_null(events, "workstation", *ACCOUNT_HOST_KEY, "ts").filter(
        is_success() | is_failure()
    )
    return attempts.select(*ARRIVAL_ORDER, *ACCOUNT_HOST_KEY, "ts", "outcome")


def find_success_after_failures(
    attempts: DataFrame, lookback: timedelta, min_failures: int
) -> DataFrame:
    """Find successful sign-ins preceded by at least ``min_failures`` failures within ``lookback``.

    ``attempts`` must be deduplicated. A failure counts from its timestamp until it expires from the
    sliding window. The count at any time is cumulative failures minus cumulative expirations, and
    the oldest failure in the window is the one following the last to expire.
    """
    ts, one, zero = col("ts"), lit(1), lit(0)
    successes = attempts.filter(is_success()).drop("outcome")
    failure_deltas = attempts.filter(is_failure()).select(
        *ACCOUNT_HOST_KEY,
        stack(
            lit(2), ts, one, zero, ts + lit(lookback + ONE_MICROSECOND), zero, one
        ).alias("ts", "made_now", "lapsed_now"),
    )
    timeline = failure_deltas.union(successes.select(*ACCOUNT_HOST_KEY, ts, zero, zero))
    timeline = timeline.groupBy(*ACCOUNT_HOST_KEY, ts).agg(
        F.sum("made_now").alias("made_now"), F.sum("lapsed_now").alias("lapsed_now")
    )
    running_counts = with_running_aggregates(
        timeline,
        ACCOUNT_HOST_KEY,
        ["ts"],
        made=running_sum(col("made_now")),
        lapsed=running_sum(col("lapsed_now")),
    )
    first_failures = running_counts.filter("made_now > 0").selectExpr(
        *ACCOUNT_HOST_KEY, "made - made_now AS lapsed", "ts AS first_failure_ts"
    )
    failure_windows = running_counts.selectExpr(
        *ACCOUNT_HOST_KEY, "ts", "lapsed", "made - lapsed AS failures"
    )
    failure_windows = failure_windows.filter(col("failures") >= min_failures)
    failure_windows = join_lookup(
        failure_windows, first_failures, [*ACCOUNT_HOST_KEY, "lapsed"]
    ).drop("lapsed")
    return join_lookup(successes, failure_windows, [*ACCOUNT_HOST_KEY, "ts"])
