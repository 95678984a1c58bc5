"""Incremental audits that report actions from indices not completed by a previous run.

Every audit returns the rows that its run appended, read back from the report. Sources that may be
corrupt provide ``faults``, with one ``fault`` per corrupt ``index_name``. A corrupt index fails and
is not recorded in the ledger, so every run retries it until it has been re-exported.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, lit

from trailsift.functions.times import timestamp_literal
from trailsift.jobs import rules
from trailsift.operators.dedup import exclude_known, keep_first
from trailsift.operators.extract import (
    extract_lenient,
    extract_strict,
    select_report_columns,
    find_strict_rejects,
)
from trailsift.operators.indices import (
    IndexSet,
    count_per_index,
    list_indices,
    pending_indices,
)
from trailsift.schemas import ARRIVAL_ORDER, HOST_ACTION_KEY, REPORT_COLUMNS
from trailsift.sources import exports, pages
from trailsift.stores.audit import DONE, FAILED, AuditStore
from trailsift.stores.report import select_report_keys
from trailsift.stores.scratch import materialize

log = logging.getLogger(__name__)


def _build_index_status(
    tried: IndexSet, actions: DataFrame, faults: DataFrame, reported: DataFrame
) -> DataFrame:
    index_counts = (
        tried.table.join(
            count_per_index(tried.keep(actions), "found"), "index_name", "left"
        )
        .join(count_per_index(reported, "new_rows"), "index_name", "left")
        .join(faults, "index_name", "left")
    )
    return index_counts.fillna(0).selectExpr(
        "index_name",
        f"nvl2(fault, '{FAILED}', '{DONE}') AS index_status",
        "nvl2(fault, 0, found) AS matches",
        "new_rows",
        "nvl2(fault, found, 0) AS waiting_matches",
        "fault",
    )


class Audit(AuditStore):
    """An audit store with the report-writing step shared by all audit types."""

    def write_report(
        self,
        actions: DataFrame,
        indices: IndexSet,
        rule: rules.Rule = rules.once_ever,
        order: Sequence[str] = ARRIVAL_ORDER,
        run_no: int | None = None,
        faults: DataFrame | None = None,
        salvage: bool = False,
    ) -> DataFrame:
        """Append the rows that ``rule`` selects from the indices. No-op if there are no indices.

        An index listed in ``faults`` is not marked as done, and its rows are included only if
        ``salvage`` is set.
        """
        if indices.is_empty:
            return select_report_columns(self.report.rows_of([]))
        completed_indices, build_status = indices, None
        if faults is not None:
            faults = materialize(indices.keep(faults), "faults")
            completed_indices = IndexSet(pending_indices(indices.table, faults))
            build_status = partial(_build_index_status, indices, actions, faults)
        candidates = (indices if salvage else completed_indices).keep(actions)
        candidates = candidates.select(*dict.fromkeys([*REPORT_COLUMNS, *order]))
        new_rows = rule(candidates, self.report.keys(), order)
        run_no = self.publish(new_rows, completed_indices.table, build_status, run_no)
        if completed_indices.names != indices.names:
            for name, fault in faults.orderBy("index_name").toLocalIterator():
                log.warning("index %s is damaged and stays pending (%s)", name, fault)
        return select_report_columns(self.report.rows_of([run_no]))

    def failures(self) -> DataFrame:
        """Return failed indices that have not since completed, each with its latest ``fault``."""
        latest_status = keep_first(self.status(), ["index_name"], [-col("run_no")])
        failed = latest_status.filter(col("index_status") == FAILED).select(
            "index_name", "fault"
        )
        return failed.join(self.finished_indices(), "index_name", "left_anti")


def audit_actions(
    audit: Audit,
    events: DataFrame,
    catalog: DataFrame,
    wanted: Column,
    rule: rules.Rule = rules.once_ever,
    faults: DataFrame | None = None,
) -> DataFrame:
    """Audit events matching ``wanted`` in the pending indices, using defaults for missing fields.

    If the rule is incremental, valid events from a corrupt index are reported immediately.
    """
    pending = audit.begin(catalog)
    actions = extract_lenient(events.filter(wanted))
    salvage = rule in rules.INCREMENTAL_RULES
    appended = audit.write_report(
        actions, pending, rule, faults=faults, salvage=salvage
    )
    audit.settle_ledger()
    return appended


def audit_per_index(
    audit: Audit,
    events: DataFrame,
    catalog: DataFrame,
    wanted: Column,
    faults: DataFrame | None = None,
) -> DataFrame:
    """Audit each pending index independently and write its match count to ``match_counts``."""
    pending = audit.begin(catalog)
    actions = extract_lenient(events.filter(wanted))
    if not pending.is_empty:
        counts = count_per_index(pending.keep(actions), "matches")
        audit.set_aside(
            pending.table.join(counts, "index_name", "left").fillna(0), "match_counts"
        )
    appended = audit.write_report(actions, pending, rules.once_per_index, faults=faults)
    audit.settle_ledger()
    return appended


def catalog_actions(
    audit: Audit,
    events: DataFrame,
    catalog: DataFrame,
    wanted: Column,
    faults: DataFrame | None = None,
) -> DataFrame:
    """Append one example of each action. Events without a host or message go to ``rejects``."""
    required_columns = ["host_name", "message"]
    pending = audit.begin(catalog)
    events = events.filter(wanted)
    if not pending.is_empty:
        audit.set_aside(
            find_strict_rejects(pending.keep(events), required_columns), "rejects"
        )
    actions = extract_strict(events, required_columns)
    appended = audit.write_report(actions, pending, rules.one_example, faults=faults)
    audit.settle_ledger()
    return appended


def audit_dump(audit: Audit, dump: exports.Dump, wanted: Column) -> DataFrame:
    """Audit a JSON-lines dump. An index with a corrupt line fails and contributes no rows."""
    parsed = exports.parse_lines(dump.lines(pending := audit.begin(dump.indices())))
    # Only matching and corrupt lines are reused downstream, so materialize just those.
    relevant_lines = parsed.filter(
        wanted | (col("line_status") == exports.STATUS_CORRUPT)
    )
    text_columns = ["host_name", "user_name", "message", "line_status", "raw_line"]
    relevant_lines = materialize(
        relevant_lines.select(*ARRIVAL_ORDER, *text_columns), "parsed-lines"
    )
    actions = extract_lenient(
        relevant_lines.filter(col("line_status") == exports.STATUS_VALID)
    )
    appended = audit.write_report(
        actions, pending, faults=exports.summarize_dump_errors(relevant_lines)
    )
    audit.settle_ledger()
    return appended


def audit_pages(audit: Audit, saved_pages: DataFrame) -> DataFrame:
    """Audit search results already filtered by the server. An unreadable page fails its index."""
    pending = audit.begin(list_indices(saved_pages))
    parsed = materialize(pages.parse_pages(pending.keep(saved_pages)), "parsed-pages")
    actions = extract_lenient(pages.explode_hits(parsed))
    faults = pages.summarize_page_errors(parsed)
    appended = audit.write_report(
        actions, pending, order=pages.HIT_ORDER, faults=faults
    )
    audit.settle_ledger()
    return appended


def backfill_late_documents(
    audit: Audit, events: DataFrame, wanted: Column, closed_at: datetime
) -> DataFrame:
    """Append actions that were first ingested into completed indices at or after ``closed_at``.

    The ledger is not modified. An action that also has an on-time occurrence was not missed
    because of late arrival, so it is not backfilled.
    """
    completed_indices = IndexSet(list_indices(audit.ledger.entries()))
    actions = extract_lenient(completed_indices.keep(events).filter(wanted))
    is_late = coalesce(col("ingested_at") >= timestamp_literal(closed_at), lit(False))
    actions = actions.select(*REPORT_COLUMNS, "seq", is_late.alias("is_late"))
    late_actions = keep_first(
        actions, HOST_ACTION_KEY, all_late=bool_and("is_late")
    ).filter("all_late")
    late_actions = materialize(
        exclude_known(late_actions, select_report_keys(audit.report.keys())), "missed"
    )
    run_numbers = [] if late_actions.isEmpty() else [audit.report.append(late_actions)]
    return select_report_columns(audit.report.rows_of(run_numbers))


def compact_report(audit: Audit) -> DataFrame:
    """Deduplicate the report by host and action, and return its rows with a ``copies`` count.

    Rows truncated before the index name are written to ``cut_short``.
    """
    audit.settle_ledger()
    rows = materialize(audit.report.rows(), "report-rows")
    audit.set_aside(rows.filter(col("index_name").isNull()), "cut_short")
    complete_rows = rows.filter(col("index_name").isNotNull()).fillna("")
    order = ["index_name", "user_name", "message"]
    compacted = materialize(
        keep_first(complete_rows, HOST_ACTION_KEY, order, copies=count("*")),
        "compacted",
    )
    audit.report.replace(compacted)
    return compacted
