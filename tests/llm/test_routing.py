"""Test multi-hop routing between blocks and shards, with one packet per (block, shard) pair."""

from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from trailsift.llm.routing import RoutingTopology, unbundle


def make_all_packets(size):
    addresses = [*product([i << 24 for i in range(size)], range(size))]
    return pa.table(
        {
            "block": [block for block, _ in addresses],
            "shard": [shard for _, shard in addresses],
            "keys": [
                f"{block}:{shard}".encode() * (shard % 3) for block, shard in addresses
            ],
        }
    )


def groups(table, column):
    return [
        table.filter(pc.equal(table[column], value)) for value in table[column].unique()
    ]


def simulate_routing(topology, partitions, levels):
    """Return the packets at each destination and the bundle count of each sender at each hop."""
    bundle_counts = []
    for level in levels:
        bundles = [topology.bundle(packets, level) for packets in partitions]
        bundle_counts += map(len, bundles)
        partitions = [*map(unbundle, groups(pa.concat_tables(bundles), "stop"))]
    return partitions, bundle_counts


@pytest.mark.parametrize(
    ("size", "fan_out"), [(1, 2), (7, 2), (27, 3), (28, 3), (30, 64)]
)
def test_packets_round_trip_between_blocks_and_shards(size, fan_out):
    topology = RoutingTopology(size, fan_out)
    packets = make_all_packets(size)
    by_shard, bundle_counts = simulate_routing(
        topology, groups(packets, "block"), range(1, topology.hops + 1)
    )
    by_block, _ = simulate_routing(topology, by_shard, reversed(range(topology.hops)))
    assert max(bundle_counts) <= fan_out
    for column, partitions in (("shard", by_shard), ("block", by_block)):
        assert [len(partition[column].unique()) for partition in partitions] == [
            1
        ] * size
        sort_keys = [("block", "ascending"), ("shard", "ascending")]
        assert pa.concat_tables(partitions).sort_by(sort_keys).equals(packets)


def test_bundle_count_grows_subquadratically():
    for size in (16, 64, 256):
        topology = RoutingTopology(size, fan_out=4)
        by_shard, forward_counts = simulate_routing(
            topology,
            groups(make_all_packets(size), "block"),
            range(1, topology.hops + 1),
        )
        _, return_counts = simulate_routing(
            topology, by_shard, reversed(range(topology.hops))
        )
        assert sum(forward_counts) == sum(return_counts) <= 4 * size * topology.hops


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="fan_out"):
        RoutingTopology(10, fan_out=1)
