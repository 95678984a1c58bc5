"""Find near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Index each document by its tokens, one per (coordinate, value) pair, and count token
   frequencies across the corpus. Two signatures with enough collisions must share one of their
   rarest tokens (prefix filtering). Most documents share none and need no further work.
2. Group the prefix posting lists by hub. A list's hub is the document with the highest total
   token frequency, so the many lists of one duplicate cluster map to few hubs, and each text is
   shuffled once per hub.
3. Within tiles of bounded size, merge posting lists, count collisions and compare full shingle
   sets. An oversized hub's documents are first partitioned into tiles that each include the hub.
   Only documents left outside its largest component are then compared with all the others.
4. If many documents are left outside, as with pages from one template, that comparison would be
   quadratic. Such groups are first assigned new hubs by the rarest shingles of their full sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trailsift.llm.arrays import mix64, lengths_to_offsets, reduce_ranges
from trailsift.llm.blocks import (
    Arrays,
    decode_responses,
    get_doc_ids,
    exchange_keys,
    make_blocks,
    map_blocks,
    summed,
    total_size,
)
from trailsift.llm.collision_join import LINK_SCHEMA, find_spanning_links
from trailsift.llm.rare_shingles import find_hubs_by_rare_shingles
from trailsift.llm.shingles import SimilarityConfig
from trailsift.llm.texts import TextBuffer, column_named, text_bytes
from trailsift.operators.graph import connected_components
from trailsift.operators.joins import broadcast_if_small, join_lookup
from trailsift.stores.scratch import materialize, release

# Fixed per-document overhead, added to the shingle count when sizing tiles.
_ROW_WEIGHT = 1_000

# A hub's texts are replicated once per partition of documents outside its largest component.
# Up to this many partitions, that is cheaper than regrouping them.
_FEW_PARTS = 3

_PROFILE_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, set_key binary, commonness long, "
    "prefix array<long>"
)


def _sketch_block(rows: pa.Table, similarity: SimilarityConfig) -> tuple[int, Arrays]:
    set_sizes, set_keys, signatures = [], [], []
    for _, texts in TextBuffer.of(rows["text"]).slices(1 << 18):
        hashes, offsets = shingle_sets = similarity.sets(texts)
        checksums = [
            reduce_ranges(np.add, h, offsets, np.uint64)
            for h in (hashes, mix64(hashes))
        ]
        set_sizes.append(np.diff(offsets))
        set_keys.append(np.stack(checksums, axis=1))
        signatures.append(similarity.signatures(shingle_sets))
    return rows.num_rows * similarity.coordinates, {
        "row_key": rows["row_key"].to_numpy(),
        "n_shingles": np.concatenate(set_sizes),
        "set_key": np.concatenate(set_keys),
        "tokens": np.concatenate(signatures),
    }


def _build_set_profiles(
    rows: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's shingle set size, set digest and prefix tokens shared with other rows."""
    prefix_length = similarity.prefix_length

    def count_tokens(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
        tokens, counts = np.unique(block["tokens"], return_counts=True)
        return tokens, counts[:, None]

    def profile_block(_: int, block: Arrays, responses: Arrays) -> dict:
        tokens = np.sort(block["tokens"], axis=1)
        unique_tokens, inverse_indices = np.unique(tokens, return_inverse=True)
        frequencies = decode_responses(unique_tokens, responses)[inverse_indices, 0]
        rarest_indices = np.argsort(frequencies, axis=1, kind="stable")[
            :, :prefix_length
        ]
        is_shared = (np.take_along_axis(frequencies, rarest_indices, 1) > 1) & (
            block["n_shingles"] > 0
        )[:, None]
        prefixes = np.take_along_axis(tokens, rarest_indices, 1)[is_shared].view(
            np.int64
        )
        return {
            "doc_id": get_doc_ids(block),
            "row_key": block["row_key"],
            "n_shingles": block["n_shingles"],
            "set_key": [key.tobytes() for key in block["set_key"]],
            "commonness": frequencies.sum(axis=1),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(is_shared.sum(axis=1)), prefixes
            ),
        }

    blocks = make_blocks(
        rows, lambda table: _sketch_block(table, similarity), block_bytes
    )
    token_counts = exchange_keys(
        [blocks], count_tokens, summed, columns=(1, 1), expected_keys=total_size(blocks)
    )
    profiles = materialize(
        map_blocks([blocks, token_counts], profile_block, _PROFILE_SCHEMA), "profiles"
    )
    release(blocks, token_counts)
    return profiles


def _explode_hub_members(distinct_sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each distinct shingle set with its text, once per ``hub`` of its posting lists."""
    postings = distinct_sets.select(
        "row_key", "commonness", explode("prefix").alias("token")
    )
    token_hubs = postings.groupBy("token").agg(
        F.max(struct("commonness", "row_key"))["row_key"].alias("hub"),
        count("*").alias("n"),
    )
    shared_postings = join_lookup(postings, token_hubs.where("n > 1"), ["token"])
    # The collected set is bounded: a document has at most one hub per prefix token.
    doc_hubs = materialize(
        shared_postings.groupBy("row_key").agg(collect_set("hub").alias("hubs")), "hubs"
    )
    texts = rows.join(
        broadcast_if_small(doc_hubs.select("row_key")), "row_key", "left_semi"
    ).distinct()
    members = distinct_sets.join(doc_hubs, "row_key").join(texts, ["row_key", "doc_id"])
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    members = members.select("doc_id", "row_key", weight, "prefix", "text", "hubs")
    members = materialize(members, "members").withColumn("component", col("doc_id"))
    return members.withColumn("hub", explode("hubs")).drop("hubs")


def _salt_partition(parts: Column | str) -> Column:
    return pmod(xxhash64("hub", "row_key"), parts)


def _join_tiles(
    tiles: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    min_matches = similarity.min_matches
    grouped = tiles.select(*keys, "component", "side", "prefix", "text").groupBy(*keys)
    return grouped.applyInArrow(
        lambda rows: find_spanning_links(rows, similarity, min_matches),
        from_arrow_schema(LINK_SCHEMA),
    )


def _find_links_within_hubs(
    members: DataFrame, crowded: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Self-join each hub's documents in a single tile, unless the hub is oversized.

    Hubs in ``crowded`` are salted into partitions, with the hub document replicated to each.
    """
    with_part_counts = join_lookup(members, crowded, ["hub"], "left").fillna(
        {"parts": 1}
    )
    all_parts = sequence(lit(0).cast("long"), col("parts") - 1)
    assigned_parts = when(col("row_key") == col("hub"), all_parts).otherwise(
        array(_salt_partition("parts"))
    )
    tiles = with_part_counts.withColumn("side", lit(0)).withColumn(
        "part", explode(assigned_parts)
    )
    return _join_tiles(tiles, ["hub", "part"], similarity)


def _plan_hub_splits(members: DataFrame, tile_weight: int) -> DataFrame:
    """Plan the partitioning of hubs that span multiple components.

    ``largest`` is the hub's largest component, ``inner`` is its partition count, and ``outer`` is
    the partition count for the remaining documents.
    """
    component_weights = members.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    plans = component_weights.groupBy("hub").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / tile_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("outer"),
    )
    return materialize(plans.where(col("outer") > 0), "plans")


def _find_cross_component_links(
    members: DataFrame, plans: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each partition outside a hub's largest component with every partition of that hub.

    The outer partitions are numbered first, followed by those of the largest component.
    """
    is_in_largest = col("component") == col("largest")
    num_outer = col("outer")
    salted = join_lookup(members, plans, ["hub"])
    salted = salted.withColumn(
        "part",
        when(is_in_largest, num_outer + _salt_partition("inner")).otherwise(
            _salt_partition(num_outer)
        ),
    )
    num_replicas = when(is_in_largest, num_outer).otherwise(num_outer + col("inner"))
    tiles = salted.withColumn(
        "other", explode(sequence(lit(0).cast("long"), num_replicas - 1))
    )
    side = when(col("part") == col("other"), 0).otherwise(col("part") + 1)
    tile_keys = {"low": least("part", "other"), "high": greatest("part", "other")}
    return _join_tiles(
        tiles.withColumns({"side": side, **tile_keys}), ["hub", *tile_keys], similarity
    )


def _with_component(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    joined = join_lookup(rows, components.toDF("doc_id", name), ["doc_id"], "left")
    return joined.withColumn(name, coalesce(name, "doc_id"))


def _regroup_by_rare_shingles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    docs = materialize(members.drop("hub").dropDuplicates(["row_key"]), "crowds")
    return docs.join(find_hubs_by_rare_shingles(docs, similarity), "row_key")


def _compute_components(
    members: DataFrame,
    known_links: DataFrame,
    similarity: SimilarityConfig,
    tile_weight: int,
    regroup: bool,
) -> DataFrame:
    """Compute connected components over ``known_links`` and all links between members of a hub."""
    part_counts = members.groupBy("hub").agg(
        ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    oversized_hubs = broadcast_if_small(
        materialize(part_counts.where("parts > 1"), "crowded")
    )
    links = known_links.union(
        _find_links_within_hubs(members, oversized_hubs, similarity)
    )
    components = materialize(connected_components(links), "components")
    if oversized_hubs.isEmpty():
        return components

    oversized_hub_members = join_lookup(
        members.drop("component"), oversized_hubs.select("hub"), ["hub"], "left_semi"
    )
    oversized_hub_members = materialize(
        _with_component(oversized_hub_members, components, "component"), "labelled"
    )
    plans = _plan_hub_splits(oversized_hub_members, tile_weight)
    needs_regroup = col("outer") > _FEW_PARTS
    if (
        regroup
        and not (hubs_to_regroup := plans.where(needs_regroup).select("hub")).isEmpty()
    ):
        regrouped = _regroup_by_rare_shingles(
            join_lookup(oversized_hub_members, hubs_to_regroup, ["hub"], "left_semi"),
            similarity,
        )
        known_links = components.toDF("src", "dst")
        plans = plans.where(~needs_regroup)
        components = _compute_components(
            regrouped, known_links, similarity, tile_weight, regroup=False
        )
    cross_links = materialize(
        _find_cross_component_links(oversized_hub_members, plans, similarity), "links"
    )
    return (
        components
        if cross_links.isEmpty()
        else connected_components(cross_links.union(components))
    )


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 16 << 20,
    tile_weight: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A component is identified by its smallest ``doc_id``, which is the document kept. Every link
    is verified on the full sets of 64-bit shingle hashes. ``block_bytes`` and ``tile_weight``
    bound the work per task, in bytes and shingles respectively, and do not affect the result.

    Null or blank text has no shingles and is never linked, and long text is compared without
    truncation. Rows that share an id count as one document with the union of their links. A row
    with a null id is never linked, has a null component and is kept. Empty input yields no rows.
    Other columns are ignored.
    """
    rows = docs.select(col("doc_id").cast("long"), text_bytes())
    rows = rows.withColumn("row_key", xxhash64("doc_id", "text"))
    profiles = _build_set_profiles(rows, similarity, block_bytes)

    # Deduplicate identical shingle sets before the join, keeping the smallest doc_id of each.
    candidates = profiles.where(col("doc_id").isNotNull() & (size("prefix") > 0))
    first_profile = F.min(struct(*profiles.drop("set_key").columns)).alias("first")
    distinct_sets = materialize(
        candidates.groupBy("set_key").agg(first_profile).select("set_key", "first.*"),
        "sets",
    )
    canonical_ids = distinct_sets.select("set_key", col("doc_id").alias("dst"))
    exact_links = join_lookup(candidates, canonical_ids, ["set_key"]).select(
        col("doc_id").alias("src"), "dst"
    )
    # Run this join in its own stage so that AQE can split partitions skewed by heavily duplicated sets.
    exact_links = materialize(exact_links, "copies")

    components = _compute_components(
        _explode_hub_members(distinct_sets, rows),
        exact_links,
        similarity,
        tile_weight,
        regroup=True,
    )
    labelled = _with_component(
        profiles.select("doc_id", "n_shingles"), components, "component_id"
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_components`` keeps, with all columns.

    Rows that share an id count as one document and are deduplicated to a single row.
    """
    labelled = near_duplicate_components(docs, similarity).where(
        col("doc_id").isNotNull()
    )
    duplicate_ids = (
        labelled.groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    duplicate_ids = materialize(duplicate_ids, "dropped")
    deduped = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicate_ids.where("kept").select("doc_id")).isEmpty():
        repeated_rows = docs.join(repeated_ids, "doc_id", "left_semi")
        canonical_row = min_by(struct("*"), xxhash64("text")).alias("row")
        deduped = deduped.union(
            repeated_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
        )
    return deduped.select(*map(column_named, docs.columns))
