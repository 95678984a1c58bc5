"""An append-only key set in which each update writes only the new keys."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.operators.dedup import exclude_known, merge_keys
from trailsift.stores.parts import PartStore
from trailsift.stores.scratch import materialize


class KeySet:
    """Stores each key once, in the ``run_no=<n>`` partition of the run that added it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._schema = schema
        self.runs = PartStore(spark, path, "run_no")

    def keys(self) -> DataFrame:
        return self.runs.read_parquet(self._schema).drop("run_no")

    def merge(self, history_keys: DataFrame, run_keys: DataFrame) -> DataFrame:
        """Add the keys of both DataFrames and return every key in the set.

        ``in_history`` flags keys that are in ``history_keys`` or were already stored, and
        ``in_run`` flags those in ``run_keys``. Nothing is written if there are no new keys.
        """
        stored = self.keys()
        incoming = materialize(merge_keys(history_keys, run_keys), "keys")
        added = materialize(
            exclude_known(incoming, stored).select(*stored.columns), "added-keys"
        )
        if not added.isEmpty():
            with self.runs.publishing(self.runs.next_number()) as path:
                added.write.parquet(path)
        history_df, run_df = (
            incoming.filter(flag).select(*added.columns)
            for flag in ("in_history", "in_run")
        )
        return merge_keys(stored.unionByName(history_df), run_df)
