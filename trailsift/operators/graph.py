"""Graph algorithms over a table of edges from ``src`` to ``dst``.

Each algorithm runs to convergence, with no iteration limit. An iteration uses only joins and
aggregations, so the neighbours of a high-degree node are never collected into one row. Its
result is materialized, so losing an executor costs at most one iteration.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from trailsift.operators.dedup import keep_first
from trailsift.operators.joins import join_lookup
from trailsift.stores.scratch import materialize, release

CombineFn = Callable[[Column, Column], Column]

# Compaction and shortcut edges only affect performance. Most graphs converge before either runs.
_PASSES_BETWEEN_TIDYING = 10
_MAX_WAYS_IN = 16
_MAX_DOUBLINGS = 12


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its destination's smallest neighbour, if that is smaller still."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "lowest")
    joined = join_lookup(edges, min_neighbours, ["dst"], "left")
    return joined.select("src", coalesce("lowest", "dst").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("lowest"))
    new_src = when(col("dst") == col("lowest"), col("src")).otherwise(col("dst"))
    return (
        join_lookup(edges, min_neighbours, ["src"])
        .select(new_src, "lowest")
        .toDF("src", "dst")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.filter("end = 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which reduce a path
    to a star in a logarithmic number of iterations. Edges always point to the smaller node.
    """
    oriented_edges = edges.filter("src <> dst").select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    stars = materialize(oriented_edges.distinct(), "stars")
    while not _is_star_forest(stars):
        previous = stars
        stars = materialize(_small_star(_large_star(stars)).distinct(), "stars")
        release(previous)
    members = stars.select(explode(array("src", "dst")), "dst")
    return members.toDF("node", "component").distinct()


def propagate_minimum(
    seeds: DataFrame, edges: DataFrame, passed_on: CombineFn, in_series: CombineFn
) -> DataFrame:
    """Return one row per reachable ``node`` with the minimum ``value`` propagated from the seeds.

    Each edge has a ``step``. ``passed_on(value, step)`` is the value propagated from ``src`` to
    ``dst``, and ``in_series(first, second)`` composes the steps of two consecutive edges. Both
    return null if traversal is not possible, and propagation must never decrease a value.

    Only frontier nodes send messages, and each iteration writes only the nodes it improves. These
    deltas are compacted periodically, and edges that can no longer improve a node are pruned.
    """
    edges = materialize(edges.select("src", "dst", "step").distinct(), "edges")
    deltas = [materialize(seeds.select("node", "value"), "frontier")]
    for iteration in count(1):
        frontier = deltas[-1]
        visited = reduce(lambda a, b: a.union(b), deltas)
        if frontier.isEmpty():
            return keep_first(visited, ["node"], ["value"])
        if iteration % _PASSES_BETWEEN_TIDYING == 0:
            visited = materialize(keep_first(visited, ["node"], ["value"]), "reached")
            active_edges = materialize(
                _filter_improving_edges(edges, frontier, visited, passed_on), "edges"
            )
            release(edges, *deltas[:-1])
            is_first_compaction = iteration == _PASSES_BETWEEN_TIDYING
            edges = (
                _add_shortcut_edges(active_edges, in_series)
                if is_first_compaction
                else active_edges
            )
            deltas = [visited, frontier]
        messages = join_lookup(
            edges, frontier.selectExpr("node AS src", "value"), ["src"]
        )
        min_value = F.min(passed_on(col("value"), col("step"))).alias("value")
        candidates = (
            messages.groupBy(col("dst").alias("node"))
            .agg(min_value)
            .filter("value IS NOT NULL")
        )
        is_dominated = expr("node = known_node AND value >= known_value")
        improved = candidates.join(
            visited.toDF("known_node", "known_value"), is_dominated, "left_anti"
        )
        deltas.append(materialize(improved, "frontier"))


def _filter_improving_edges(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame, passed_on: CombineFn
) -> DataFrame:
    """Keep the edges whose destination would improve if they carried the minimum frontier value."""
    joined = join_lookup(edges, visited.toDF("dst", "known"), ["dst"], "left")
    joined = joined.withColumn("smallest", frontier.agg(F.min("value")).scalar())
    lower_bound = passed_on(col("smallest"), col("step"))
    can_improve = coalesce(lower_bound < col("known"), lower_bound.isNotNull())
    return joined.filter(can_improve).select(*edges.columns)


def _add_shortcut_edges(edges: DataFrame, in_series: CombineFn) -> DataFrame:
    """Add shortcuts of 2, 4, 8, ... hops along chains, allowing parallel and bidirectional edges.

    Each node gains at most a few shortcuts of each length, and a chain can then be traversed in a
    logarithmic number of iterations.
    """
    shortcuts = edges
    for _ in range(_MAX_DOUBLINGS):
        low_in_degree_nodes = (
            shortcuts.groupBy("dst").count().filter(col("count") <= _MAX_WAYS_IN)
        )
        shortcuts = join_lookup(shortcuts, low_in_degree_nodes, ["dst"], "left_semi")
        first_hops = shortcuts.selectExpr("src AS start", "dst AS src", "step AS first")
        two_hops = join_lookup(shortcuts, first_hops, ["src"]).filter("start <> dst")
        step = F.min(in_series(col("first"), col("step"))).alias("step")
        best_paths = (
            two_hops.groupBy(col("start").alias("src"), "dst", "first")
            .agg(step)
            .drop("first")
        )
        shortcuts = materialize(best_paths.filter("step IS NOT NULL"), "jumps")
        if shortcuts.isEmpty():
            break
        edges = edges.union(shortcuts)
    return materialize(edges.distinct(), "edges")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
    steps_per_pass: int = 7,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, ``in_links`` and ``out_links``.

    Duplicate edges count once. Every score is within the relative ``tolerance`` of the exact
    solution. A dangling node distributes its score uniformly over all nodes, as teleportation
    does, so the scores solve ``x = 1 + damping * received(x)``, normalized to sum to one.
    """
    edges = materialize(edges.select("src", "dst").distinct(), "edges")
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_links"),
        count_if(col("end") == 0).alias("out_links"),
    )
    nodes = materialize(nodes, "nodes")
    weights = join_lookup(edges, nodes.withColumnRenamed("node", "src"), ["src"])
    weights = weights.select("src", "dst", (damping / col("out_links")).alias("share"))
    weights = materialize(weights, "shares")
    base_ranks = nodes.select("node", lit(1.0).alias("mass"))

    def update_ranks(ranks: DataFrame, num_steps: int) -> DataFrame:
        for _ in range(num_steps):
            messages = join_lookup(
                weights, ranks.select(col("node").alias("src"), "mass"), ["src"]
            )
            contributions = messages.select("dst", col("mass") * col("share"))
            ranks = (
                base_ranks.union(contributions)
                .groupBy("node")
                .agg(F.sum("mass").alias("mass"))
            )
        return ranks

    # A pass maps x to b + Mx, where b is the result of the first pass. If no rank increases by
    # more than tolerance * b, summing over all later passes puts x within tolerance of the limit.
    initial_ranks = update_ranks(base_ranks, steps_per_pass - 1)
    state = materialize(
        initial_ranks.withColumn("allowance", tolerance * col("mass")), "ranks"
    )
    while True:
        previous = state.select("node", "allowance", col("mass").alias("mass_before"))
        updated = materialize(
            update_ranks(state, steps_per_pass).join(previous, "node"), "ranks"
        )
        release(state)
        state = updated
        if state.filter("mass - mass_before > allowance").isEmpty():
            break
    score = col("mass") / state.agg(F.sum("mass")).scalar()
    return state.select("node", score.alias("score")).join(nodes, "node")
