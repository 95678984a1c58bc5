"""Plans that train ML models on the snapshot's events."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trailsift.labels import DEFAULT_ACCOUNT
from trailsift.models import (
    event_codes,
    host_clusters,
    likely_hosts,
    message_templates,
    unusual_days,
    volume_forecast,
)
from trailsift.sources.snapshot import Snapshot
from trailsift.stores.scratch import scratch_path

TRAINING_CUTOFF = datetime(2024, 3, 18)
FORECAST_START = date(2024, 3, 25)


def event_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the event code of each new or unlabeled document from its message."""
    events = Snapshot(spark, data_dir).events()
    return event_codes.classify_events(
        events, TRAINING_CUTOFF, scratch_path(spark, "classifier")
    )


def host_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts by event distribution and report each host's distance from its cluster."""
    return host_clusters.host_behaviour_clusters(Snapshot(spark, data_dir).events())


def expected_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five new hosts that each account is most likely to access."""
    return likely_hosts.expected_hosts(
        Snapshot(spark, data_dir).events(), TRAINING_CUTOFF
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of daily event counts per host, with the actual counts."""
    return volume_forecast.daily_volume_forecast(
        Snapshot(spark, data_dir).events(), FORECAST_START
    )


def unusual_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the account's host-days for anomalous actions, hours and sources."""
    return unusual_days.unusual_host_days(
        Snapshot(spark, data_dir).events(), DEFAULT_ACCOUNT
    )


def learned_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's learned message template and its parameter values."""
    return message_templates.learned_message_templates(
        Snapshot(spark, data_dir).events()
    )
