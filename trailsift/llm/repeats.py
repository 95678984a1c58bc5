"""Exact substring deduplication of long passages, using run-length indexes of bounded size.

Each window of the minimum length has an anchor (a minimizer): the smallest hash among its shorter
substrings. Identical windows have the same anchor, so a window whose anchor occurs in no other
document cannot be a duplicate. The rest are assigned a route (a partition key) based on where their
anchor first occurs. This co-locates identical windows in one shard and keeps most adjacent windows
in one passage. Each shard indexes its passages and flags windows that occur in an earlier document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from trailsift.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    lengths_to_offsets,
    range_indices,
    find_run_starts,
    sort_with_order,
)
from trailsift.llm.blocks import (
    BLOCK_SCHEMA,
    Arrays,
    decode_responses,
    make_block_row,
    get_doc_ids,
    exchange_keys,
    make_blocks,
    map_blocks,
    store_blocks,
    total_size,
)
from trailsift.llm.run_length_index import find_repeated_windows
from trailsift.llm.texts import TextBuffer, sliding_uint64, hash_byte_ranges, text_bytes
from trailsift.stores.scratch import materialize, release

SHARD_BYTES = 1 << 19

# Anchors in the same span of bytes share a route. Frequent anchors use the narrower span.
_WIDE_SPAN = 1_024
_NARROW_SPAN = 64
_OFTEN = 2_048
_PASSAGE_WINDOWS = 1_024

# Sentinel routes for anchors unique to one document, and for hot anchors too common for one shard.
_UNSHARED, _CROWDED = 0, 1
_NUM_ROUTES = 2**32 - 2

_MAX_RANK = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"


def _find_anchor_runs(
    texts: TextBuffer, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start and window count of each run of windows sharing an anchor."""
    num_lanes = max(width // 12, 1)
    num_candidates = width - 8 * num_lanes + 1
    runs = []
    for row_slice, (data, offsets) in texts.slices(1 << 16):
        words = (
            sliding_uint64(np.append(data, np.zeros(width, np.uint8))) * GOLDEN_GAMMA
        )
        words ^= words >> 32
        hashes = words[: len(data) + num_candidates].copy()
        for lane in range(1, num_lanes):
            hashes += hashes << 23
            hashes ^= words[8 * lane :][: len(hashes)]
        covered = 1
        while step := min(covered, num_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        is_run_start = np.append(True, hashes[1:] != hashes[:-1])
        is_run_start[offsets] = True
        starts = np.flatnonzero(is_run_start)
        limits = offsets[1:].repeat(np.diff(starts.searchsorted(offsets))) - width + 1
        run_lengths = np.minimum(starts[1:], limits) - starts[:-1]
        starts = starts[:-1][run_lengths > 0]
        run_lengths = run_lengths[run_lengths > 0]
        runs.append(
            (
                mix64(hashes[starts]),
                starts + texts.offsets[row_slice.start],
                run_lengths,
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _assign_anchor_routes(blocks: DataFrame, width: int, crowded: int) -> DataFrame:
    """Assign each anchor a single route and send it to every block that contains the anchor."""

    def count_anchors(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
        anchors, starts, _ = _find_anchor_runs(
            TextBuffer(block["data"], block["offsets"]), width
        )
        anchors, order = sort_with_order(anchors)
        offsets = np.append(find_run_starts(anchors), len(anchors))
        first_pos = starts[order[offsets[:-1]]]
        counts = np.diff(offsets)
        repeated = np.flatnonzero(counts > 1)
        last_pos = starts[order[offsets[repeated + 1] - 1]]
        doc_indices = block["offsets"].searchsorted(
            [first_pos[repeated], last_pos], side="right"
        )
        counts[repeated[doc_indices[0] == doc_indices[1]]] = 1
        return anchors[offsets[:-1]], np.stack(
            [first_pos // _NARROW_SPAN, counts], axis=1
        )

    def assign_routes(
        groups: np.ndarray,
        first_rows: np.ndarray,
        values: np.ndarray,
        block_ids: np.ndarray,
    ):
        counts = np.bincount(groups, values[:, 1])
        buckets = values[first_rows, 0]
        buckets = np.where(
            counts > _OFTEN, ~buckets, buckets // (_WIDE_SPAN // _NARROW_SPAN)
        )
        routes = (
            2
            + mix64(mix64(block_ids[first_rows]) + buckets.astype(np.uint64))
            % _NUM_ROUTES
        )
        routes[counts > crowded], routes[counts == 1] = _CROWDED, _UNSHARED
        return routes[groups, None]

    expected_anchors = total_size(blocks) * 6 // width
    return exchange_keys(
        [blocks],
        count_anchors,
        assign_routes,
        columns=(2, 1),
        expected_keys=expected_anchors,
        key_type=np.uint32,
    )


def _extract_passages(
    block_id: int, block: Arrays, responses: Arrays, width: int
) -> dict:
    """Group a block's consecutive windows that share a route into passages."""
    data, offsets = texts = TextBuffer(block["data"], block["offsets"])
    anchors, starts, run_lengths = _find_anchor_runs(texts, width)
    anchors, inverse = distinct(anchors)
    routes = decode_responses(anchors, responses)[inverse, 0]

    # Route each window of a hot anchor by its own hash to avoid skew.
    hot_starts = range_indices(
        starts[routes == _CROWDED], run_lengths[routes == _CROWDED]
    )
    hot_routes = [
        hash_byte_ranges(data, chunk, np.full(len(chunk), width)).view(np.int64)
        for chunk in np.array_split(hot_starts, len(hot_starts) // 200_000 + 1)
    ]
    starts, run_lengths, routes = (
        column[routes > _CROWDED] for column in (starts, run_lengths, routes)
    )
    run_offsets = lengths_to_offsets(run_lengths)
    first_runs = find_run_starts(routes, starts - run_offsets[:-1])
    relative_offsets = run_offsets[:-1] - run_offsets[first_runs].repeat(
        np.diff(first_runs, append=len(starts))
    )
    first_runs = np.union1d(
        first_runs, find_run_starts(relative_offsets // _PASSAGE_WINDOWS)
    )
    lengths = np.diff(run_offsets[first_runs], append=run_offsets[-1]) + width - 1

    starts, lengths = np.append(starts[first_runs], hot_starts), np.append(
        lengths, [width] * len(hot_starts)
    )
    lengths = lengths.astype(np.int64)
    ranks = np.where(block["lacks_id"], _MAX_RANK, block["doc_id"])
    raw_bytes = data.tobytes()
    return {
        "block": np.full(len(starts), block_id),
        "start": starts,
        "length": lengths,
        "rank": ranks[offsets.searchsorted(starts, side="right") - 1],
        "route": np.concatenate([routes[first_runs], *hot_routes]),
        "passage": pa.array(
            (raw_bytes[s : s + n] for s, n in zip(starts, lengths)), pa.binary()
        ),
    }


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges in each text. Returns text indices, starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = offsets.searchsorted(starts, side="right") - 1
    group_starts = find_run_starts(
        text_indices, np.cumsum(starts > np.roll(max_ends, 1))
    )
    return (
        text_indices[group_starts],
        starts[group_starts],
        max_ends[np.roll(group_starts, -1) - 1],
    )


def _build_span_lists(spans: tuple[np.ndarray, ...], offsets: np.ndarray) -> pa.Array:
    """Build a list of merged ranges for each text, relative to the start of that text."""
    text_indices, starts, ends = spans
    bounds = [starts - offsets[text_indices], ends - offsets[text_indices]]
    structs = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(len(offsets))), structs
    )


def _mark_shard_repeats(shard: pa.Table, width: int) -> pa.Table:
    passages = TextBuffer.of(shard["passage"])
    is_repeated = find_repeated_windows(passages, shard["rank"].to_numpy(), width)
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    spans = _build_span_lists(
        _merge_ranges(starts, ends + width - 1, passages.offsets), passages.offsets
    )
    return shard.select(["route", "digest", "rank"]).append_column("spans", spans)


def _find_repeated_ranges(
    passages: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of the repeated ranges in each ``block``.

    Passages are deduplicated before indexing: only the earliest copy is indexed, and later copies
    are marked as fully repeated. Even a passage that makes up a third of the corpus is therefore a
    single row in one shard.
    """
    unique_passages = passages.groupBy("route", "digest", "passage").agg(
        F.min("rank").alias("rank")
    )
    unique_passages = materialize(unique_passages, "distinct")
    num_shards = (
        unique_passages.agg(F.sum(length("passage"))).first()[0] or 0
    ) // shard_bytes + 1
    passage_spans = unique_passages.groupBy(
        pmod("route", lit(num_shards))
    ).applyInArrow(
        lambda shard: _mark_shard_repeats(shard, width),
        "route long, digest long, rank long, spans array<struct<start: long, end: long>>",
    )
    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("length").alias("end"))
    )
    joined = passages.drop("passage").join(
        passage_spans, ["route", "digest", "rank"], "left"
    )
    spans = joined.withColumn("span", explode(coalesce("spans", full_span)))
    bounds = (
        (col("start") + col("span")[field]).alias(field) for field in ("start", "end")
    )
    return spans.select("block", *bounds)


def _remove_ranges(_: int, block: Arrays, removed: Arrays) -> dict:
    data, offsets = block["data"], block["offsets"]
    text_indices, starts, ends = spans = _merge_ranges(
        removed["start"], removed["end"], offsets
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    ]
    offset_shifts = lengths_to_offsets(ends - starts)[
        text_indices.searchsorted(np.arange(len(offsets)))
    ]
    return {
        "doc_id": get_doc_ids(block),
        "n_bytes": np.diff(offsets),
        "kept": TextBuffer(kept_bytes, offsets - offset_shifts).to_arrow(),
        "spans": _build_span_lists(spans, offsets),
    }


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    shard_bytes: int = SHARD_BYTES,
    crowded: int = 16_384,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` found in a document with a smaller ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, the ``kept`` UTF-8 bytes and the removed ``spans``,
    which are merged and end-exclusive. A span may split a multi-byte character. Matches are found
    in the original input and never cross document boundaries. An anchor that occurs more than
    ``crowded`` times is spread across shards. ``crowded``, ``block_bytes`` and ``shard_bytes`` only
    bound the work per task and do not affect the result.

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are
    kept. Null ids sort last, and empty input yields no rows. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 at least")

    def build_text_block(rows: pa.Table) -> tuple[int, Arrays]:
        texts = TextBuffer.of(rows["text"])
        return len(texts.data), texts._asdict()

    def pack_ranges(rows: pa.Table) -> pa.Table:
        bounds = {
            field: rows[field].drop_null().to_numpy() for field in ("start", "end")
        }
        return pa.table(
            make_block_row(rows["block"][0].as_py(), len(bounds["end"]), bounds)
        )

    blocks = make_blocks(
        docs.select("doc_id", text_bytes()), build_text_block, block_bytes
    )
    routes = _assign_anchor_routes(blocks, min_bytes, crowded)
    passages = map_blocks(
        [blocks, routes],
        lambda *args: _extract_passages(*args, min_bytes),
        "block long, start long, length long, rank long, route long, passage binary",
    )
    passages = materialize(
        passages.withColumn("digest", xxhash64("passage")), "passages"
    )
    # Add a placeholder row with a null range per block, so blocks without repeats still form a group.
    removals = _find_repeated_ranges(passages, min_bytes, shard_bytes)
    removals = removals.unionByName(blocks.select("block"), allowMissingColumns=True)
    removed = store_blocks(
        removals.groupBy("block").applyInArrow(pack_ranges, BLOCK_SCHEMA), "removed"
    )
    release(routes, passages)
    return map_blocks([blocks, removed], _remove_ranges, _RESULT_SCHEMA)
