"""Route packets between blocks and shards through relays with bounded fan-out.

Block and shard counts both grow with the corpus, so one row per (block, shard) pair would grow
quadratically. Instead, packets with the same next hop (``stop``) are batched into one row, a parcel.
The nodes form a butterfly network: each level serves fewer shards and more blocks than the previous
one, so every node handles roughly the load of one shard. Responses take the reverse route.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailsift.llm.arrays import (
    mix64,
    lengths_to_offsets,
    find_run_starts,
    sort_with_order,
)
from trailsift.llm.texts import TextBuffer

FAN_OUT = 1_024

_ADDRESS_DTYPES = {"block": np.int64, "shard": np.int32}


def routed_batch_schema(*payload_columns: str) -> str:
    """Return the parcel schema for packets with ``block``, ``shard`` and the given binary columns."""
    return ", ".join(
        ["stop long", *(f"{name} binary" for name in ("labels", *payload_columns))]
    )


def _header_dtype(payload_columns: list[str]) -> np.dtype:
    """Return the dtype of a packet header: the address and the length of each payload."""
    return np.dtype(
        [*_ADDRESS_DTYPES.items(), *((name, np.int32) for name in payload_columns)]
    )


def unbundle(parcels: pa.Table) -> pa.Table:
    """Unpack parcels into one row per packet."""
    payload_columns = parcels.drop_columns(["stop", "labels"]).column_names
    headers = TextBuffer.of(parcels["labels"]).data.view(_header_dtype(payload_columns))
    columns = {name: headers[name].astype(np.int64) for name in _ADDRESS_DTYPES}
    for name in payload_columns:
        columns[name] = TextBuffer(
            TextBuffer.of(parcels[name]).data, lengths_to_offsets(headers[name])
        ).to_arrow()
    return pa.table(columns)


@dataclass(frozen=True)
class RoutingTopology:
    """Routing network with blocks at level 0, shards at level ``hops`` and relays in between.

    When routing towards the shards, no block or relay sends more than ``fan_out`` parcels.
    """

    shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.shards)

    def _stops(self, packets: pa.Table, level: int) -> np.ndarray:
        blocks, shards = (
            packets[name].to_numpy().astype(np.int64) for name in _ADDRESS_DTYPES
        )
        if level == 0:
            return blocks
        hops = self.hops
        radix = next(
            n for n in count(int(self.shards ** (1 / hops))) if n**hops >= self.shards
        )
        # Each range of `span` shards has `span` relays, and blocks are hash-partitioned across them.
        span = radix ** (hops - level)
        return shards // span * span + (mix64(blocks) % span).astype(np.int64)

    def bundle(self, packets: pa.Table, level: int) -> pa.Table:
        """Batch packets into one parcel per ``stop`` that they are routed through at ``level``."""
        stops, order = sort_with_order(self._stops(packets, level))
        packets = packets.take(order)
        run_starts = find_run_starts(stops)
        bounds = np.append(run_starts, len(stops))
        payload_columns = packets.drop_columns([*_ADDRESS_DTYPES]).column_names
        headers = np.empty(len(stops), _header_dtype(payload_columns))
        payloads = {}
        for name in _ADDRESS_DTYPES:
            headers[name] = packets[name].to_numpy()
        for name in payload_columns:
            data, offsets = TextBuffer.of(packets[name])
            headers[name], payloads[name] = (
                np.diff(offsets),
                TextBuffer(data, offsets[bounds]).to_arrow(),
            )
        packed_headers = TextBuffer(
            headers.view(np.uint8), bounds * headers.itemsize
        ).to_arrow()
        return pa.table(
            {"stop": stops[run_starts], "labels": packed_headers, **payloads}
        )

    def _relay(self, parcels: DataFrame, level: int) -> DataFrame:
        def rebundle(incoming: pa.Table) -> pa.Table:
            return self.bundle(unbundle(incoming), level)

        return parcels.groupBy("stop").applyInArrow(rebundle, parcels.schema)

    def to_shards(self, parcels: DataFrame) -> DataFrame:
        """Route parcels bundled for level 1 forward until each ``stop`` is a shard."""
        for level in range(2, self.hops + 1):
            parcels = self._relay(parcels, level)
        return parcels

    def to_blocks(self, parcels: DataFrame) -> DataFrame:
        """Route parcels bundled for level ``hops - 1`` back until each ``stop`` is a block."""
        for level in reversed(range(self.hops - 1)):
            parcels = self._relay(parcels, level)
        return parcels
