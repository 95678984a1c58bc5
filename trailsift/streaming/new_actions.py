"""Report each of an account's (host, action) pairs exactly once, as documents arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, current_timestamp, sha2, to_json, unhex

from trailsift.operators.dedup import exclude_known, keep_first
from trailsift.operators.extract import extract_account_actions
from trailsift.schemas import (
    ARRIVAL_ORDER,
    HOST_ACTION_KEY,
    REPORT_COLUMNS,
    SEEN_KEYS_SCHEMA,
)
from trailsift.stores.parts import PartStore, publish_version
from trailsift.stores.report import Report, read_external_report, select_report_keys
from trailsift.streaming.runner import StreamJob, advance_state


class NewActions(StreamJob):
    """Tracks (host, action) pairs in the state store and appends new ones to the CSV ``report``.

    ``dropDuplicates`` would shuffle every row of a hot key to one task, so this job uses a
    stateful aggregation, which combines rows map-side. Deduplicating over all time rules out a
    watermark, so the state holds only a hash and two timestamps per pair, and the example row is
    chosen within the batch. Keys from ``earlier_report`` are copied once to ``earlier_keys``.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        account: str,
        output_dir: str,
        earlier_report: str | None = None,
    ):
        super().__init__(output_dir)
        self._account = account
        self._report = Report(spark, f"{output_dir}/report")
        self._earlier_keys = PartStore(spark, f"{output_dir}/earlier_keys", "version")
        if earlier_report is not None and not self._earlier_keys.numbers():
            keys_df = select_report_keys(
                read_external_report(spark, earlier_report)
            ).distinct()
            publish_version(keys_df, self._earlier_keys.path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the action rows plus an ``is_new`` marker row per pair first seen in the batch."""
        actions_df = extract_account_actions(stream_df, self._account).select(
            *REPORT_COLUMNS, "seq"
        )
        key_hash = unhex(sha2(to_json(array(*HOST_ACTION_KEY)), 256))
        actions_df = actions_df.withColumn("pair", key_hash)
        # In a stream, current_timestamp() is the batch start time and is stable across replays.
        timestamped_df = actions_df.select(
            "pair", current_timestamp().alias("batch_time")
        )
        is_first_batch = F.min("batch_time") == F.max("batch_time")
        new_pairs_df = (
            timestamped_df.groupBy("pair")
            .agg(is_first_batch.alias("is_new"))
            .filter("is_new")
        )
        return actions_df.unionByName(new_pairs_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._report.runs:
            advance_state(batch_df)
            return
        deduplicated_df = keep_first(
            batch_df, ["pair"], ["is_new", *ARRIVAL_ORDER], marks=count("is_new")
        )
        known_keys_df = self._earlier_keys.read_parquet(SEEN_KEYS_SCHEMA).select(
            *HOST_ACTION_KEY
        )
        self._report.append(
            exclude_known(deduplicated_df.filter("marks > 0"), known_keys_df),
            run_no=batch_id,
        )

    def result(self) -> DataFrame:
        """Return all rows reported by the stream."""
        return self._report.rows()
