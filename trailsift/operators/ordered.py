"""Running aggregates over groups of any size.

A plain window function processes each group in a single task. Here the rows are range-partitioned
into evenly sized slices, so a large group spans many of them. The window runs within each slice,
and a table with one row per slice carries over a group's total from its preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from trailsift.operators.joins import join_lookup
from trailsift.stores.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate that can be reapplied to partial results, and a function that merges two."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_own_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_own_row else -1
        )
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column, includes_own_row: bool = True) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), includes_own_row
    )


def running_max(value: Column, includes_own_row: bool = True) -> RunningAggregate:
    """Define a running maximum. A struct that starts with the sort columns yields the latest one."""
    return RunningAggregate(value, F.max, greatest, includes_own_row)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates, ordered by ``order_by``, within each group of ``keys``.

    Rows must be unique on ``keys`` and ``order_by``, since range partitioning cannot split ties.
    Aggregate any ties first.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumns(
        {"_slice": spark_partition_id(), "_whole": lit(0)}
    )
    # Range boundaries come from sampling. Materialize so that every reader sees the same slices.
    partitioned = materialize(partitioned, "slices")
    group_cols = [*keys] or ["_whole"]
    slice_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    windowed = partitioned.withColumns(
        {name: agg.over(slice_window) for name, agg in aggregates.items()}
    )
    if len(partitioned.inputFiles()) <= 1:
        return windowed.select(*df.columns, *aggregates)

    # Only one group can span each boundary, so there are fewer carryover rows than slices.
    carryover = broadcast(_compute_slice_carryover(partitioned, group_cols, aggregates))
    return join_lookup(windowed, carryover, ["_slice", *group_cols], "left").select(
        *df.columns,
        *(
            agg.merge(col("_carried")[n], col(n)).alias(n)
            for n, agg in aggregates.items()
        ),
    )


def _compute_slice_carryover(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice that continues a group, aggregate the group's preceding slices."""
    totals = partitioned.groupBy("_slice", *group_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_cols = (
        agg.aggregate(col(n)).over(preceding).alias(n) for n, agg in aggregates.items()
    )
    return totals.select(
        "_slice",
        *group_cols,
        struct(*carryover_cols).alias("_carried"),
        (row_number().over(group_window) > 1).alias("_continues"),
    ).filter("_continues")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number as ``position``. Rows must be unique on ``order_by``."""
    return with_running_aggregates(df, [], order_by, position=running_sum(lit(1)))
