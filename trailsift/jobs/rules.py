"""Deduplication rules that select the rows an audit reports.

A rule takes the run's events (including ``short_message``), the keys already reported, and the
columns to order the events by. It returns the events to report.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trailsift.operators import dedup
from trailsift.schemas import HOST_ACTION_KEY
from trailsift.stores.report import select_report_keys

Rule = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def once_ever(actions: DataFrame, report: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep the first event for each unreported (host, action) pair."""
    return dedup.keep_first_unreported(actions, select_report_keys(report), order)


def once_per_account(
    actions: DataFrame, report: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Keep the first event for each unreported (account, host, action) key."""
    return dedup.keep_first_unreported(
        actions, select_report_keys(report, ["user_name", *HOST_ACTION_KEY]), order
    )


def once_per_index(
    actions: DataFrame, report: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Keep the first event per index for each unreported (host, action) pair."""
    first_per_index = dedup.keep_first(actions, ["index_name", *HOST_ACTION_KEY], order)
    return dedup.exclude_known(first_per_index, select_report_keys(report))


def whole_debut(
    actions: DataFrame, report: DataFrame, _order: Sequence[str]
) -> DataFrame:
    """Keep all events of each unreported (host, action) pair from the first index containing it."""
    return dedup.keep_first_index_rows(actions, select_report_keys(report))


def one_example(
    actions: DataFrame, _report: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Keep one event per action in this run, ignoring case, host and previous runs."""
    return dedup.keep_first_per_action(actions, order)


# Rules that report the same keys whether an index is processed at once or incrementally.
INCREMENTAL_RULES = (once_ever, once_per_account)
