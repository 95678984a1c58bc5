"""Corpus-wide aggregation for key sets too large to store as one row per key.

A corpus is stored as size-bounded blocks, each a single row of compressed arrays. In an exchange,
every block sends its distinct keys to the shards that own them and receives a response per key.
This limits skew: a hot key that makes up a third of the corpus reaches its shard only once per
block. Keys are shuffled as packed arrays, which is much cheaper than shuffling rows. Every step
is materialized as a table.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailsift.llm.arrays import find_run_starts
from trailsift.llm.routing import (
    FAN_OUT,
    RoutingTopology,
    routed_batch_schema,
    unbundle,
)
from trailsift.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    limit_arrow_batches,
    rebatch_by_size,
)
from trailsift.stores.scratch import materialize, materialize_buckets

Arrays = dict[str, np.ndarray]

BLOCK_SCHEMA = "block long, size long, arrays binary"
KEYS_PER_SHARD = 400_000

_QUESTIONS = routed_batch_schema("keys", "small", "large")
_REPLIES = routed_batch_schema("small", "large")
_LARGE = 255
_BLOCKS_PER_PARTITION = 1 << 24
_BLOCKS_PER_BUCKET = 4

# A packet with this many keys justifies its own row; relaying it would only add a second shuffle.
_KEYS_PER_ROW = 128

# Multi-megabyte rows need small Parquet row groups, and their payload is already compressed.
_LARGE_ROWS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return np.ascontiguousarray(values, np.min_scalar_type(values.max(initial=0)))


def _compress_arrays(arrays: Arrays) -> bytes:
    """Compress integer arrays by byte plane, so that small values produce long runs of zeros."""
    header, frames = [], []
    for name, array in arrays.items():
        stored = downcast_unsigned(array) if array.min(initial=0) >= 0 else array
        byte_planes = stored.T.ravel().view(np.uint8).reshape(-1, stored.itemsize).T
        frames.append(zstandard.compress(byte_planes.ravel(), 1))
        header.append(
            [name, array.dtype.str, stored.dtype.str, array.shape, len(frames[-1])]
        )
    return b"".join([json.dumps(header).encode(), b"\n", *frames])


def _decompress_arrays(payload: bytes) -> Arrays:
    offset = payload.index(b"\n") + 1
    arrays = {}
    for name, dtype, stored_dtype, shape, size in json.loads(payload[:offset]):
        byte_planes = np.frombuffer(
            zstandard.decompress(payload[offset : offset + size]), np.uint8
        )
        flat = np.stack(
            np.split(byte_planes, np.dtype(stored_dtype).itemsize), axis=1
        ).view(stored_dtype)
        arrays[name] = flat.reshape(shape[::-1]).T.astype(dtype, copy=False)
        offset += size
    return arrays


def make_block_row(block: int, size: int, arrays: Arrays) -> dict[str, list]:
    """Build one ``BLOCK_SCHEMA`` row. ``size`` is a caller-defined count to sum across blocks."""
    return {"block": [block], "size": [size], "arrays": [_compress_arrays(arrays)]}


def choose_num_buckets(df: DataFrame, block_bytes: int) -> int:
    """Choose a bucket count that puts a few blocks of ``text`` in each and keeps all cores busy."""
    total_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    full_buckets = total_bytes // max(_BLOCKS_PER_BUCKET * block_bytes, SLICE_BYTES)
    return full_buckets + min(cores, total_bytes // SLICE_BYTES + 1)


def store_blocks(
    blocks_df: DataFrame, label: str, buckets: int | None = None
) -> DataFrame:
    """Materialize a block table. Tables with the same ``buckets`` count join without a shuffle."""
    limit_arrow_batches(blocks_df.sparkSession)
    if buckets:
        return materialize_buckets(blocks_df, label, "block", buckets, **_LARGE_ROWS)
    return materialize(blocks_df, label, **_LARGE_ROWS)


def total_size(blocks_df: DataFrame) -> int:
    return blocks_df.agg(F.sum("size")).first()[0] or 0


def choose_fan_out(keys_per_block: int) -> int:
    """Return how many shards a block of this size should send to directly, without a relay."""
    return max(FAN_OUT, keys_per_block // _KEYS_PER_ROW)


def make_blocks(
    df: DataFrame,
    encode_fn: Callable[[pa.Table], tuple[int, Arrays]],
    block_bytes: int,
    buckets: int | None = None,
) -> DataFrame:
    """Apply ``encode_fn`` per ``block_bytes`` of ``text`` and store the results with ``doc_id``."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
        for block, table in enumerate(
            rebatch_by_size(batches, block_bytes), first_block_id
        ):
            size, arrays = encode_fn(table)
            arrays["doc_id"] = table["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
            arrays["lacks_id"] = table["doc_id"].is_null().to_numpy()
            yield pa.record_batch(make_block_row(block, size, arrays))

    return store_blocks(
        df.mapInArrow(encode_partition, BLOCK_SCHEMA), "blocks", buckets
    )


def get_doc_ids(block: Arrays) -> pa.Array:
    return pa.array(block["doc_id"], mask=block["lacks_id"])


def map_blocks(
    block_dfs: Sequence[DataFrame], map_fn: Callable[..., Mapping], schema: str
) -> DataFrame:
    """Join the tables on ``block`` and return the columns from ``map_fn(block, *arrays)``."""
    aliases = [f"arrays_{i}" for i in range(len(block_dfs))]
    aliased_dfs = (
        df.select("block", col("arrays").alias(name))
        for df, name in zip(block_dfs, aliases)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch["block"].to_pylist()):
                # Workers are reused across tasks, and NumPy cannot use memory held by Arrow's pool.
                pa.default_memory_pool().release_unused()
                columns = map_fn(
                    block,
                    *(_decompress_arrays(batch[name][row].as_py()) for name in aliases),
                )
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return reduce(
        lambda left, right: left.join(right, "block"), aliased_dfs
    ).mapInArrow(map_partition, schema)


def _split_into_packets(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` into Arrow binary values."""
    return TextBuffer(items.view(np.uint8), offsets * items.itemsize).to_arrow()


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode rows of counts as packets. Most fit in one byte; overflows are stored separately."""
    flat = counts.ravel()
    offsets = offsets * counts.shape[1]
    overflow_idx = np.flatnonzero(flat >= _LARGE)
    return {
        "small": _split_into_packets(
            np.minimum(flat, _LARGE).astype(np.uint8), offsets
        ),
        "large": _split_into_packets(
            flat[overflow_idx].astype(np.int64), overflow_idx.searchsorted(offsets)
        ),
    }


def _decode_counts(packets: pa.Table, columns: int) -> np.ndarray:
    flat = TextBuffer.of(packets["small"]).data.astype(np.int64)
    flat[flat == _LARGE] = TextBuffer.of(packets["large"]).data.view(np.int64)
    return flat.reshape(-1, columns)


def _order_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``keys`` by shard, and the shard IDs in that order."""
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def exchange_keys(
    block_dfs: Sequence[DataFrame],
    request_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    response_fn: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    *,
    columns: tuple[int, int],
    expected_keys: int,
    key_type: type = np.uint64,
    fan_out: int = FAN_OUT,
    buckets: int | None = None,
) -> DataFrame:
    """Group equal keys across all blocks and store the responses for ``decode_responses``.

    ``request_fn(*arrays)`` returns a block's distinct 64-bit hashes and a row of counts for each.
    ``response_fn(groups, firsts, values, blocks)`` receives one shard's entries, sorted by block,
    with each entry's group ID and the index of each key's first entry. It returns a row of counts
    per entry. ``columns`` holds the widths of the request and response rows. A narrower
    ``key_type`` reduces shuffle size when occasional key collisions within a shard are acceptable.
    ``fan_out`` limits the number of rows each block sends and does not affect the results.
    """
    shards = expected_keys // KEYS_PER_SHARD + 1
    topology = RoutingTopology(shards, fan_out)

    def build_requests(block: int, *arrays: Arrays) -> Mapping:
        keys, values = request_fn(*arrays)
        order, shard_ids = _order_by_shard(keys, shards)
        # A block with no keys sends one empty packet so that it still gets a response row.
        starts = find_run_starts(shard_ids) if len(keys) else np.zeros(1, np.int64)
        offsets = np.append(starts, len(keys))
        packets = {
            "block": np.full(len(starts), block),
            "shard": shard_ids[starts] if len(keys) else [block % shards],
            "keys": _split_into_packets(
                keys.astype(key_type, copy=False)[order], offsets
            ),
            **_encode_counts(values.take(order, axis=0), offsets),
        }
        bundles = topology.bundle(pa.table(packets), level=1)
        return {name: bundles[name].combine_chunks() for name in bundles.column_names}

    def build_responses(bundles: pa.Table) -> pa.Table:
        packets = unbundle(bundles).sort_by("block")
        keys = TextBuffer.of(packets["keys"])
        offsets = keys.offsets // np.dtype(key_type).itemsize
        groups = (
            pa.array(keys.data.view(key_type)).dictionary_encode().indices.to_numpy()
        )
        firsts = find_run_starts(np.maximum.accumulate(groups))
        block_ids = packets["block"].to_numpy().repeat(np.diff(offsets))
        responses = response_fn(
            groups, firsts, _decode_counts(packets, columns[0]), block_ids
        )
        routing_cols = {name: packets[name] for name in ("block", "shard")}
        return topology.bundle(
            pa.table(routing_cols | _encode_counts(responses, offsets)),
            topology.hops - 1,
        )

    def merge_responses(bundles: pa.Table) -> pa.Table:
        packets = unbundle(bundles)
        responses = _decode_counts(packets.sort_by("shard"), columns[1])
        arrays = {"answers": responses, "shards": np.array([shards])}
        return pa.table(
            make_block_row(packets["block"][0].as_py(), len(responses), arrays)
        )

    requests_df = topology.to_shards(map_blocks(block_dfs, build_requests, _QUESTIONS))
    responses_df = topology.to_blocks(
        requests_df.groupBy("stop").applyInArrow(build_responses, _REPLIES)
    )
    if buckets:
        responses_df = responses_df.repartition(buckets, "stop")
    merged_df = responses_df.groupBy("stop").applyInArrow(merge_responses, BLOCK_SCHEMA)
    return store_blocks(merged_df, "answers", buckets)


def decode_responses(keys: np.ndarray, exchange_result: Arrays) -> np.ndarray:
    """Return a block's exchange responses in the order of the ``keys`` it requested."""
    order = _order_by_shard(keys, int(exchange_result["shards"][0]))[0]
    responses = np.empty_like(exchange_result["answers"], order="F")
    for column, received in zip(responses.T, exchange_result["answers"].T):
        column[order] = received
    return responses


def summed(
    groups: np.ndarray, _firsts: np.ndarray, values: np.ndarray, *_
) -> np.ndarray:
    """Return each entry's per-key totals across all blocks, for use as a ``response_fn``."""
    totals = np.stack([np.bincount(groups, column) for column in values.T], axis=1)
    return downcast_unsigned(totals.astype(np.int64)).take(groups, axis=0)


def summed_and_numbered(
    groups: np.ndarray, firsts: np.ndarray, values: np.ndarray, *_
) -> np.ndarray:
    """Return the per-key totals, with each key's shard-local group ID as the last column."""
    return np.hstack([summed(groups, firsts, values), groups[:, None]])


def compact_keys(keys: np.ndarray, numbered: Arrays) -> np.ndarray:
    """Replace each key's low 32 bits with an ID unique within its shard, preserving the shard."""
    return keys >> 32 << 32 | decode_responses(keys, numbered)[:, -1].astype(np.uint64)
