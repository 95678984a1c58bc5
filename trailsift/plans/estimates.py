"""Sketch-based query plans for estimating report size and checking keys against large reports."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.analytics import estimates
from trailsift.jobs import summaries
from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path


def approx_hosts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct host count and report row count for each account."""
    return estimates.approx_hosts_per_account(Snapshot(spark, data_dir).events())


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth in distinct keys from one small persisted sketch per index."""
    events = Snapshot(spark, data_dir).events()
    return summaries.track_key_growth(events, scratch_path(spark, "summaries"))


def heavy_host_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: the hosts and actions that make up at least 0.1% of all events."""
    return estimates.heavy_host_actions(Snapshot(spark, data_dir).events())


def known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the account's actions as definitely new or possibly already reported.

    Uses a persisted probabilistic filter built from the prior report.
    """
    snapshot = Snapshot(spark, data_dir)
    output_dir = scratch_path(spark, "summaries")
    summaries.store_report_filter(snapshot.prior_report(), output_dir)
    return summaries.screen_actions(snapshot.events(), DEFAULT_ACCOUNT, output_dir)
