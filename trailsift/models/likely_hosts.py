"""Recommend machines that an account is likely to use next, based on its inferred team.

Teams are detected by label propagation over the bipartite account-machine graph. Candidates are
ranked by popularity within the account's team, followed by the most popular machines fleet-wide.
Every step is linear in the number of visits: no account is scored against all machines.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from trailsift.functions.text import machine_of
from trailsift.functions.times import timestamp_literal
from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import running_sum, with_running_aggregates
from trailsift.stores.scratch import materialize

# A machine or account whose degree exceeds the team size is weak evidence of team membership,
# so its vote is down-weighted in proportion to its degree.
_TEAM_SIZE = 20


def expected_hosts(
    events: DataFrame, cutoff: datetime, choices: int = 5, passes: int = 4
) -> DataFrame:
    """Return each account's top ``choices`` machines among those not visited before ``cutoff``."""
    history = events.filter(col("ts") < timestamp_literal(cutoff))
    visits = history.select("user_name", machine_of("host_name").alias("machine"))
    visits = materialize(
        filter_not_null(visits, "user_name", "machine").distinct(), "visits"
    )
    weighted = visits
    for node_col in visits.columns:
        degrees = visits.groupBy(node_col).agg(count("*").alias(f"{node_col}_partners"))
        weighted = join_lookup(weighted, degrees, [node_col])
    weighted = materialize(weighted, "weighted-visits")
    return _recommend(
        join_lookup(weighted, _group_similar_accounts(weighted, passes), ["user_name"]),
        choices,
    )


def _group_similar_accounts(visits: DataFrame, passes: int) -> DataFrame:
    def propagate_labels(
        labelled_visits: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        weight = expr(f"1000000000 div greatest({source_col}_partners, {_TEAM_SIZE})")
        votes = labelled_visits.groupBy(target_col, "team").agg(
            F.sum(weight).alias("votes")
        )
        return votes.groupBy(target_col).agg(
            F.max(struct("votes", "team"))["team"].alias("team")
        )

    account_labels = propagate_labels(
        visits.withColumn("team", xxhash64("machine")), "machine", "user_name"
    )
    for _ in range(passes - 1):
        machine_labels = propagate_labels(
            join_lookup(visits, account_labels, ["user_name"]), "user_name", "machine"
        )
        account_labels = propagate_labels(
            join_lookup(visits, machine_labels, ["machine"]), "machine", "user_name"
        )
        account_labels = materialize(account_labels, "teams")
    return account_labels


def _recommend(visits: DataFrame, choices: int) -> DataFrame:
    # Count each visit for its team and for the whole fleet, which is represented by a null team.
    visits = visits.withColumn("team", explode(array("team", lit(None))))
    rankings = with_running_aggregates(
        visits.groupBy("team", "machine", "machine_partners").count(),
        ["team"],
        [desc("count"), desc("machine_partners"), "machine"],
        place=running_sum(lit(1)),
    )
    # An account's best unvisited machines are within ``choices`` ranks of the top or of a visited one.
    visited = join_lookup(
        visits, rankings.select("team", "machine", "place"), ["team", "machine"]
    )
    next_ranks = explode(sequence(col("place") + 1, col("place") + choices)).alias(
        "place"
    )
    candidate_ranks = visited.select("user_name", "team", next_ranks).filter(
        col("place") > choices
    )
    top_machines = rankings.filter(col("place") <= choices)
    team_members = (
        filter_not_null(visits, "team").select("user_name", "team").distinct()
    )
    fleet_members = team_members.withColumn("team", lit(None).cast("long"))
    # The fleet-wide top list has at most ``choices`` rows, all of them candidates for every account.
    fleet_top = collect_list(struct("place", "machine"))
    fleet_top = top_machines.filter(isnull("team")).agg(fleet_top).scalar()
    columns = ["user_name", "team", "place", "machine"]
    candidates = (
        join_lookup(candidate_ranks, rankings, ["team", "place"])
        .select(*columns)
        .union(join_lookup(team_members, top_machines, ["team"]).select(*columns))
        .union(
            fleet_members.withColumn("top", fleet_top).select(
                "user_name", "team", inline("top")
            )
        )
    )
    candidates = candidates.groupBy("user_name", "machine").agg(
        F.min(struct(isnull("team"), "place")).alias("standing")
    )
    unvisited = candidates.join(visits, ["user_name", "machine"], "left_anti")
    # Spark also applies the row number limit before the shuffle.
    choice_no = row_number().over(Window.partitionBy("user_name").orderBy("standing"))
    ranked = unvisited.select("user_name", choice_no.alias("choice_no"), "machine")
    return ranked.filter(col("choice_no") <= choices)
