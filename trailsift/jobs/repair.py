"""Verify a ledger against the report and reopen indices that were marked finished prematurely."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from trailsift.operators.extract import extract_lenient
from trailsift.operators.indices import IndexSet, list_indices
from trailsift.schemas import HOST_ACTION_KEY
from trailsift.stores.audit import AuditStore
from trailsift.stores.report import select_report_keys

CONFIRMED = "confirmed"
REOPENED = "reopened"
UNVERIFIABLE = "unverifiable"

log = logging.getLogger(__name__)


def verify_ledger(
    audit: AuditStore,
    events: DataFrame,
    event_filter: Column,
    faults: DataFrame | None = None,
) -> DataFrame:
    """Return the status a repair would assign to each ledger index. No other index is read.

    ``pairs`` counts the distinct (host, action) pairs among an index's events that match
    ``event_filter``. ``unreported_pairs`` counts those not in the report under any index or
    account. An index with unreported pairs or with ``faults`` is 'reopened'. An index with no
    events is 'unverifiable', and the rest are 'confirmed'.
    """
    ledger_indices = IndexSet(list_indices(audit.finished_indices()))
    events = ledger_indices.keep(events)
    pairs = (
        extract_lenient(events.filter(event_filter))
        .select("index_name", *HOST_ACTION_KEY)
        .distinct()
    )
    reported = (
        select_report_keys(audit.report.keys())
        .distinct()
        .withColumn("is_reported", lit(True))
    )
    # Each pair has at most one row per index, so this join has no hot keys.
    counts = pairs.join(reported, [*HOST_ACTION_KEY], "left").groupBy("index_name")
    counts = counts.agg(
        count("*").alias("pairs"),
        count_if(isnull("is_reported")).alias("unreported_pairs"),
    )
    stored_indices = list_indices(events).withColumn("is_stored", lit(True))
    indices = ledger_indices.table.join(counts, "index_name", "left").join(
        stored_indices, "index_name", "left"
    )
    is_incomplete = col("unreported_pairs") > 0
    if faults is not None:
        indices = indices.join(ledger_indices.keep(faults), "index_name", "left")
        is_incomplete |= isnotnull("fault")
    status = when(is_incomplete, REOPENED).when(col("is_stored"), CONFIRMED)
    status = status.otherwise(UNVERIFIABLE).alias("index_status")
    return indices.select("index_name", status, "pairs", "unreported_pairs").fillna(0)


def repair_ledger(
    audit: AuditStore,
    events: DataFrame,
    event_filter: Column,
    faults: DataFrame | None = None,
) -> DataFrame:
    """Remove indices that ``verify_ledger`` marks 'reopened' from the ledger; return its findings.

    The next audit reprocesses those indices. The findings are saved under ``repairs``, and the
    report is not modified.
    """
    audit.settle_ledger()
    findings = audit.set_aside(
        verify_ledger(audit, events, event_filter, faults), "repairs"
    )
    reopened = IndexSet(findings.filter(col("index_status") == REOPENED))
    if not reopened.is_empty:
        audit.ledger.reopen(reopened.table)
    for name in sorted(reopened.names):
        log.warning("index %s was not audited in full and is pending again", name)
    return findings
