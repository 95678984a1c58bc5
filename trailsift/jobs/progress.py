"""Read-only progress reporting based on an audit's stored status."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from trailsift.analytics.coverage import percent_of
from trailsift.operators.dedup import keep_first
from trailsift.operators.indices import IndexSet, count_per_index, list_indices
from trailsift.stores.audit import DONE, FAILED, PENDING, AuditStore
from trailsift.stores.scratch import materialize


def get_index_progress(
    audit: AuditStore,
    catalog: DataFrame,
    event_reader: Callable[[IndexSet], DataFrame],
    predicate: Column,
) -> DataFrame:
    """Return the status ('done', 'failed' or 'pending') of each cataloged or attempted index.

    ``matches`` counts the documents that satisfy ``predicate``; for a failed index, only readable
    ones are counted. ``new_rows`` is the number of rows added to the report across all
    ``attempts``, and ``fault`` is the reason the latest attempt failed. A reopened index is pending.

    ``event_reader`` returns the events for a set of indices, and receives only the indices that
    have no stored match count.
    """
    aggregations = {"all_rows": F.sum("new_rows"), "attempts": count("*")}
    latest_status = keep_first(
        audit.status(), ["index_name"], [-col("run_no")], **aggregations
    )
    completed_indices = list_indices(audit.finished_indices()).withColumn(
        "is_done", lit(True)
    )
    all_indices = list_indices(catalog).join(latest_status, "index_name", "full")
    all_indices = materialize(
        all_indices.join(completed_indices, "index_name", "left"), "progress"
    )

    uncounted_events = event_reader(
        IndexSet(all_indices.filter("attempts IS NULL"))
    ).filter(predicate)
    index_counts = all_indices.join(
        count_per_index(uncounted_events, "counted"), "index_name", "left"
    )
    has_failed = isnull("is_done") & (col("index_status") == FAILED)
    status = when(col("is_done"), DONE).when(has_failed, FAILED).otherwise(PENDING)
    return index_counts.select(
        "index_name",
        status.alias("index_status"),
        expr("coalesce(matches + waiting_matches, counted, 0)").alias("matches"),
        col("all_rows").alias("new_rows"),
        zeroifnull("attempts").alias("attempts"),
        when(has_failed, col("fault")).alias("fault"),
    )


def summarize_progress(indices: DataFrame) -> DataFrame:
    """Return one row with index counts by status and the percentage of matches processed."""
    status = col("index_status")
    totals = indices.agg(
        *(count_if(status == state).alias(state) for state in (DONE, FAILED, PENDING)),
        F.sum("matches").alias("matches"),
        F.sum(when(status == DONE, col("matches"))).alias("done_matches"),
    )
    return totals.fillna(0).withColumn(
        "percent_done", percent_of("done_matches", "matches")
    )
