"""Helpers for selecting which indices to read and pruning scans to them."""

import json
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, from_json, lit

from trailsift.functions.search import any_of

NAMES_PER_PAGE = 10_000


def restore_empty_index_name(df: DataFrame) -> DataFrame:
    """Rows read from a folder for each index. Such folders turn the empty name into null."""
    return df.fillna({"index_name": ""})


def list_indices(df: DataFrame) -> DataFrame:
    return df.select("index_name").distinct()


def count_per_index(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("index_name").agg(count("*").alias(count_col))


def pending_indices(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the indices in the catalog that are not recorded in the ledger."""
    return catalog.select("index_name").subtract(ledger.select("index_name"))


class IndexSet:
    """A snapshot of distinct index names, collected at construction.

    The names are batched into literal ``IN`` filters, which prune partitions and row groups before
    the scan. The driver holds one name per index, as it already does for partition discovery.
    """

    def __init__(self, indices: DataFrame, batch_size: int = NAMES_PER_PAGE):
        names = [name for (name,) in indices.select("index_name").dropna().collect()]
        self.names = frozenset(names)
        self.is_empty = not names
        batches = batched(names, batch_size)
        self._is_member = any_of(col("index_name").isin(*batch) for batch in batches)
        exploded_names = explode(from_json(lit(json.dumps(names)), "array<string>"))
        single_row_df = indices.sparkSession.range(1, numPartitions=1)
        self.table = single_row_df.select(exploded_names.alias("index_name"))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to these indices."""
        return df.filter(self._is_member)

    def skip(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to other indices."""
        return df.filter(~self._is_member)
