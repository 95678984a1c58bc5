"""Prefix filtering for large groups of similar documents that mostly miss the match threshold.

Pages built from one template collide in most signature positions, and signatures are too coarse to
separate pairs just below the threshold from those above it. Full shingle sets can: with shingles
sorted rarest first, a similar pair must share one in its prefixes, and template shingles sort last.
This is the positional prefix filter of Xiao, Wang, Lin and Yu (2008). It has no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from trailsift.llm.arrays import distinct, expand_ranges
from trailsift.llm.blocks import (
    Arrays,
    decode_responses,
    exchange_keys,
    make_blocks,
    map_blocks,
    summed,
    total_size,
)
from trailsift.llm.shingles import SimilarityConfig
from trailsift.llm.texts import TextBuffer
from trailsift.operators.joins import join_lookup
from trailsift.stores.scratch import materialize, release

_BLOCK_BYTES = 4 << 20
_POSTING_SCHEMA = (
    "row_key long, component long, shingle long, size long, largest_partner long"
)


def _build_shingle_set_block(
    similarity: SimilarityConfig, rows: pa.Table
) -> tuple[int, Arrays]:
    shingle_sets = [
        similarity.sets(texts) for _, texts in TextBuffer.of(rows["text"]).slices()
    ]
    shingles = np.concatenate([hashes for hashes, _ in shingle_sets])
    return len(shingles), {
        "row_key": rows["row_key"].to_numpy(),
        "component": rows["component"].to_numpy(),
        "sizes": np.concatenate([np.diff(offsets) for _, offsets in shingle_sets]),
        "shingles": shingles,
    }


def _count_shingle_frequencies(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    shingles, doc_freqs = np.unique(block["shingles"], return_counts=True)
    return shingles, doc_freqs[:, None]


def _prefix_postings(percent: int, _: int, block: Arrays, answers: Arrays) -> dict:
    """Emit a posting for each shingle that could be a document's first overlap with a similar one.

    The total overlap cannot exceed the number of shingles remaining from that position, which
    gives ``largest_partner``, an upper bound on the size of the matching document.
    """
    shingles, inverse = distinct(block["shingles"])
    doc_freqs = decode_responses(shingles, answers)[inverse, 0]
    doc_indices, positions = expand_ranges(block["sizes"])
    # Sets are pre-sorted and lexsort is stable, so frequency ties break the same way in every set.
    rarest_first = np.lexsort((doc_freqs, doc_indices))
    size = block["sizes"][doc_indices]
    max_partner_size = (size - positions) * (100 + percent) // percent - size
    is_candidate = (doc_freqs[rarest_first] > 1) & (
        100 * max_partner_size >= percent * size
    )
    return {
        "row_key": block["row_key"][doc_indices[is_candidate]],
        "component": block["component"][doc_indices[is_candidate]],
        "shingle": block["shingles"][rarest_first[is_candidate]].view(np.int64),
        "size": size[is_candidate],
        "largest_partner": max_partner_size[is_candidate],
    }


def find_hubs_by_rare_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``row_key``, ``hub``) rows so similar documents in different components share a hub.

    ``docs`` has one row per ``row_key``, with ``doc_id``, ``component`` and ``text``. The hub of a
    posting list is the document with the most slack (``largest_partner - size``), as it is the most
    likely to match the others. Documents that cannot gain a new edge get no hub.
    """
    rows = docs.select("doc_id", "row_key", "component", "text")
    blocks = make_blocks(
        rows, partial(_build_shingle_set_block, similarity), _BLOCK_BYTES
    )
    doc_freqs = exchange_keys(
        [blocks],
        _count_shingle_frequencies,
        summed,
        columns=(1, 1),
        expected_keys=total_size(blocks),
    )
    build_postings = partial(_prefix_postings, similarity.percent)
    postings = materialize(
        map_blocks([blocks, doc_freqs], build_postings, _POSTING_SCHEMA), "prefixes"
    )
    release(blocks, doc_freqs)

    # The smaller set in a similar pair allows a partner at least its own size, so its slack is >= 0.
    slack = col("largest_partner") - col("size")
    hub_candidates = postings.filter(slack >= 0)
    shingle_stats = hub_candidates.groupBy("shingle").agg(
        F.max(struct(slack, "row_key"))["row_key"].alias("hub"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    )
    eligible = join_lookup(postings, shingle_stats, ["shingle"])
    eligible = materialize(
        eligible.filter("largest_partner >= smallest AND size <= largest"), "lists"
    )
    spans_components = F.min("component") < F.max("component")
    bridging_shingles = (
        eligible.groupBy("shingle").agg(spans_components.alias("split")).filter("split")
    )
    unresolved = join_lookup(eligible, bridging_shingles, ["shingle"], "left_semi")
    hubs = materialize(unresolved.select("row_key", "hub").distinct(), "hubs")
    release(postings, eligible)
    return hubs
