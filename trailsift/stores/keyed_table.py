"""A merge-on-read Parquet table for streaming upserts that writes only the changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trailsift.operators.dedup import keep_first
from trailsift.stores.parts import PartStore


class UpsertTable:
    """Stores the changed rows of each batch and resolves each key to its latest row on read.

    Once ``max_parts`` batches have accumulated, the next one compacts the table into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 20,
    ):
        self._schema = f"{schema}, is_removed boolean"
        self._keys = keys
        self._max_parts = max_parts
        self.batches = PartStore(spark, path, "batch_no")

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        ``prefilter`` is applied to the stored rows before they are merged. If it keeps any row
        for a key, it must keep the latest one.
        """
        stored = self.batches.read_parquet(self._schema)
        return self._merged(prefilter(stored) if prefilter else stored).drop(
            "is_removed"
        )

    def upsert(
        self, batch_no: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df`` and delete the keys in ``removed`` that are not in ``df``."""
        changes = df.withColumn("is_removed", lit(False))
        if removed is not None:
            changes = changes.unionByName(removed.withColumn("is_removed", lit(True)))
        should_compact = len(self.batches.numbers()) >= self._max_parts
        if should_compact:
            batch_df = changes.withColumn("batch_no", lit(batch_no))
            changes = self._merged(
                self.batches.read_parquet(self._schema).unionByName(batch_df)
            )
        with self.batches.publishing(batch_no, base=should_compact) as path:
            changes.write.parquet(path)

    def _merged(self, stored: DataFrame) -> DataFrame:
        latest = keep_first(stored, self._keys, [-col("batch_no"), "is_removed"])
        return latest.filter(~col("is_removed")).drop("batch_no")
