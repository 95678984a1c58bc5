"""Audit progress metrics: per-index document counts, and ledger and report coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from trailsift.functions.search import is_account
from trailsift.operators.extract import extract_account_actions
from trailsift.operators.indices import IndexSet, pending_indices
from trailsift.schemas import HOST_ACTION_KEY
from trailsift.stores.report import select_report_keys


def percent_of(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded half up to one decimal place, or null if the denominator is 0."""
    # Use integer arithmetic so floating-point error cannot round an exact tie (e.g. 0.15) down.
    return (
        expr(f"(2000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)")
        / 10
    )


def _count_entries_per_index(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("index_name").agg(count("*").alias("ledger_entries"))


def count_matches_per_index(
    events: DataFrame, catalog: DataFrame, account: str
) -> DataFrame:
    """Count all documents and those matching the account for each index in the catalog."""
    counts = events.groupBy("index_name").agg(
        count("*").alias("documents"), count_if(is_account(account)).alias("matches")
    )
    catalog_counts = (
        catalog.select("index_name").join(counts, "index_name", "left").fillna(0)
    )
    return catalog_counts.withColumn("no_matches", col("matches") == 0)


def backlog_progress(
    events: DataFrame, catalog: DataFrame, ledger: DataFrame, account: str
) -> DataFrame:
    """Return a one-row summary of how many of the account's documents are in processed indices."""
    counts = count_matches_per_index(
        events.filter(is_account(account)), catalog, account
    )
    is_processed = col("ledger_entries").isNotNull()
    totals = counts.join(_count_entries_per_index(ledger), "index_name", "left").agg(
        count("*").alias("indices"),
        count_if(~is_processed).alias("pending_indices"),
        F.sum("matches").alias("matches"),
        F.sum(when(is_processed, col("matches"))).alias("processed_matches"),
    )
    return totals.fillna(0).withColumn(
        "percent_done", percent_of("processed_matches", "matches")
    )


def ledger_reconcile(
    events: DataFrame, catalog: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Classify every index found in any input as 'done', 'pending', 'gone' or 'unlisted'."""
    document_counts = events.groupBy("index_name").agg(count("*").alias("documents"))
    indices = (
        catalog.select("index_name", lit(True).alias("is_listed"))
        .join(_count_entries_per_index(ledger), "index_name", "full")
        .join(document_counts, "index_name", "full")
        .fillna({"is_listed": False, "ledger_entries": 0, "documents": 0})
    )
    in_catalog = col("is_listed")
    in_ledger = col("ledger_entries") > 0
    status = (
        when(in_catalog & in_ledger, "done")
        .when(in_catalog, "pending")
        .when(in_ledger, "gone")
        .otherwise("unlisted")
    )
    return indices.select(
        "index_name", status.alias("index_status"), "ledger_entries", "documents"
    )


def audit_run_summary(
    events: DataFrame,
    catalog: DataFrame,
    ledger: DataFrame,
    report: DataFrame,
    account: str,
) -> DataFrame:
    """Count the already reported, new and repeated matches in each pending index."""
    pending = IndexSet(pending_indices(catalog, ledger))
    actions = extract_account_actions(pending.keep(events), account)
    counts = actions.groupBy(*HOST_ACTION_KEY, "index_name").agg(
        count("*").alias("matches")
    )
    reported_keys = (
        select_report_keys(report).distinct().withColumn("is_known", lit(True))
    )
    # Each (host, action) has at most one row per index, so neither the join nor the window is skewed.
    is_first_seen = expr(
        "index_name = min(index_name) OVER (PARTITION BY host_name, short_message)"
    )
    pairs = counts.join(reported_keys, [*HOST_ACTION_KEY], "left").withColumn(
        "is_debut", is_first_seen
    )
    per_index = pairs.groupBy("index_name").agg(
        F.sum("matches").alias("matches"),
        F.sum(when(col("is_known"), col("matches"))).alias("known_rows"),
        count_if(col("is_known").isNull() & col("is_debut")).alias("new_rows"),
    )
    summary = pending.table.join(per_index, "index_name", "left").fillna(0)
    return summary.withColumn("repeated_rows", expr("matches - known_rows - new_rows"))
