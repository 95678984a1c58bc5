"""Aggregation over the ranges that cover each point, without a range join.

An integer range decomposes into aligned blocks whose lengths are powers of two (dyadic
intervals), at most two of each length, and a point falls in one block of each length. Ranges are
aggregated by block and points are joined to their blocks, so the cost is linear in ranges plus
points, times a logarithmic factor, regardless of how much the ranges overlap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from trailsift.operators.joins import join_lookup


def _explode_levels(length_expr: str) -> Column:
    return explode(sequence(lit(0), length(F.bin(expr(length_expr))) - 1))


def aggregate_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """For each 1-based ``point``, aggregate the same key's ranges where ``low <= point < high``.

    ``aggregates`` maps columns of ``ranges`` to ``F.sum``, ``F.min`` or ``F.max``. Points must be
    distinct. Points not covered by any range get nulls.
    """
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    start_block = expr("shiftright(low - 1, level) + 1")
    end_block = expr("shiftright(high, level)")
    boundary_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    blocks = (
        ranges.withColumn("level", _explode_levels("high - low"))
        .filter(start_block < end_block)
        .withColumn("block", explode(array_compact(boundary_blocks)))
        .groupBy(*keys, "level", "block")
        .agg(*agg_exprs)
    )
    point_blocks = points.withColumn("level", _explode_levels("point"))
    point_blocks = point_blocks.withColumn("block", expr("shiftright(point, level)"))
    joined = join_lookup(point_blocks, blocks, [*keys, "level", "block"], "left")
    return joined.groupBy(*points.columns).agg(*agg_exprs)
