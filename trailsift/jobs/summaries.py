"""Jobs that persist compact summaries (sketches, Bloom filters) and answer queries from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailsift.analytics import estimates
from trailsift.operators import bloom
from trailsift.operators.dedup import keep_first
from trailsift.operators.indices import IndexSet
from trailsift.stores.parts import PartStore, publish_version
from trailsift.stores.report import select_report_keys

_SKETCHES_SCHEMA = "index_name string, documents bigint, sketch binary"


def track_key_growth(events: DataFrame, output_dir: str) -> DataFrame:
    """Store per-index sketches in ``key_sketches`` and estimate key growth from the latest ones.

    Messages are read only for indices that are new or whose row count has changed.
    """
    sketch_store = PartStore(
        events.sparkSession, f"{output_dir}/key_sketches", "run_no"
    )

    def read_latest_sketches() -> DataFrame:
        return keep_first(
            sketch_store.read_parquet(_SKETCHES_SCHEMA),
            ["index_name"],
            [-col("run_no")],
        )

    if sketch_store.numbers():
        row_counts = events.groupBy("index_name").count()
        events = IndexSet(
            row_counts.subtract(
                read_latest_sketches().select("index_name", "documents")
            )
        ).keep(events)
    with sketch_store.publishing(sketch_store.next_number()) as path:
        estimates.build_index_key_sketches(events).write.parquet(path)
    return estimates.estimate_key_growth(read_latest_sketches())


def store_report_filter(report: DataFrame, output_dir: str) -> None:
    """Write a Bloom filter of the report's keys to ``report_filter``, at under 2 bytes per key."""
    publish_version(
        bloom.build_bloom_filter(select_report_keys(report)),
        f"{output_dir}/report_filter",
    )


def screen_actions(events: DataFrame, account: str, output_dir: str) -> DataFrame:
    """Classify the account's keys as definitely new or possibly known using the Bloom filter."""
    versions = PartStore(events.sparkSession, f"{output_dir}/report_filter", "version")
    if not versions.numbers():
        raise FileNotFoundError(f"no filter has been stored in {versions.path}")
    return estimates.screen_known_keys(
        events, account, versions.read_parquet(bloom.BLOOM_FILTER_SCHEMA)
    )
