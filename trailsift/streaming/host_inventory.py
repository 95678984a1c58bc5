"""Maintain a continuously updated table of the hosts on which an account is active."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from trailsift.functions.search import is_account
from trailsift.functions.text import extract_action
from trailsift.operators.extract import filter_not_null
from trailsift.schemas import ARRIVAL_ORDER
from trailsift.stores.keyed_table import UpsertTable
from trailsift.streaming.runner import StreamJob, advance_state

_HOSTS_SCHEMA = """
    host_name string, documents bigint, first_ts timestamp_ntz, last_ts timestamp_ntz,
    last_action string
"""


class HostInventory(StreamJob):
    """Keeps one row per host in the state store and upserts changed rows into ``hosts``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, account: str, output_dir: str):
        super().__init__(output_dir)
        self._account = account
        self._hosts = UpsertTable(
            spark, f"{output_dir}/hosts", _HOSTS_SCHEMA, ["host_name"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        account_df = filter_not_null(
            stream_df.filter(is_account(self._account)), "host_name"
        )
        return account_df.groupBy("host_name").agg(
            count("*").alias("documents"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by(extract_action("message"), struct("ts", *ARRIVAL_ORDER)).alias(
                "last_action"
            ),
        )

    def result(self) -> DataFrame:
        return self._hosts.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._hosts.batches:
            advance_state(batch_df)
        else:
            self._hosts.upsert(batch_id, batch_df)
