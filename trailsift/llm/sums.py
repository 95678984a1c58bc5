"""Tree aggregation of fixed-length vectors across any number of partitions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TermsFn = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]


def _sum_partitions(df: DataFrame, terms_fn: TermsFn) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if isinstance(total := sum(terms_fn(batches)), np.ndarray):
            yield pa.record_batch({"sums": [total.astype(np.float64).tobytes()]})

    return df.mapInArrow(sum_partition, "sums binary")


def _deserialize_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(row.as_buffer()) for batch in batches for row in batch["sums"]
    )


def tree_sum(df: DataFrame, terms_fn: TermsFn, fan_in: int) -> np.ndarray:
    """Return the flattened sum of the arrays that ``terms_fn`` yields for ``df``.

    ``df`` must be materialized and non-empty. Each partition is summed locally, then the partial
    sums are tree-reduced so that neither a task nor the driver gets many more than ``fan_in``.
    """
    sums, num_partitions = _sum_partitions(df, terms_fn), df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = -(-num_partitions // fan_in)
        sums = _sum_partitions(sums.repartition(num_partitions), _deserialize_sums)
    return sum(np.frombuffer(row.sums) for row in sums.collect())
