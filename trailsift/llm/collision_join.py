"""Inverted-index similarity join over one tile of documents, held in a task's memory."""

import numpy as np
import pyarrow as pa

from trailsift.llm.arrays import lengths_to_offsets, range_indices, reduce_ranges
from trailsift.llm.shingles import SimilarityConfig
from trailsift.llm.texts import TextBuffer

LINK_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})


class TileIndex:
    """Signatures, shingle sets and posting lists of a tile's documents, indexed by row position."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig, min_matches: int):
        self._similarity = similarity
        self._min_matches = min_matches
        shingle_sets = similarity.sets(TextBuffer.of(rows["text"]))
        self._signatures = np.ascontiguousarray(similarity.signatures(shingle_sets))
        self._sizes = np.diff(shingle_sets.offsets)

        # A shingle that occurs in only one document of the tile cannot be in any intersection.
        _, shingle_ids, doc_freqs = np.unique(
            shingle_sets.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self._shingles = shingle_ids[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[shingle_sets.offsets]
        self._shared = np.diff(self._offsets)
        self._marks = np.zeros(len(doc_freqs), bool)

        prefixes = rows["prefix"].combine_chunks()
        tokens = prefixes.flatten().to_numpy()
        order = np.argsort(tokens, kind="stable")
        self._postings = prefixes.value_parent_indices().to_numpy()[order]
        self._list_starts = tokens[order].searchsorted(tokens)
        self._ahead = np.argsort(order) - self._list_starts
        self._prefix_offsets = lengths_to_offsets(prefixes.value_lengths().to_numpy())

    def posted_before(self, doc: int) -> np.ndarray:
        """Return a mask of the earlier documents that share a prefix token with ``doc``."""
        prefix = slice(*self._prefix_offsets[doc : doc + 2])
        mask = np.zeros(len(self._sizes), bool)
        mask[
            self._postings[
                range_indices(self._list_starts[prefix], self._ahead[prefix])
            ]
        ] = True
        return mask

    def colliding(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates with enough signature collisions, most collisions first.

        The long posting lists of frequent tokens are skipped during the merge. A candidate's
        membership in them is determined from its signature instead.
        """
        max_overlap = np.minimum(self._shared[candidates], self._shared[doc])
        size_sums = self._sizes[candidates] + self._sizes[doc]
        candidates = candidates[self._similarity.is_reached(max_overlap, size_sums)]
        collisions = (self._signatures[candidates] == self._signatures[doc]).sum(axis=1)
        order = np.argsort(-collisions)
        return candidates[order[collisions[order] >= self._min_matches]]

    def confirmed(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact set similarity to ``doc`` meets the threshold."""
        doc_shingles = self._shingles[self._offsets[doc] : self._offsets[doc + 1]]
        self._marks[doc_shingles] = True
        hits = self._marks[
            self._shingles[
                range_indices(self._offsets[candidates], self._shared[candidates])
            ]
        ]
        self._marks[doc_shingles] = False
        overlap = reduce_ranges(
            np.add, hits, lengths_to_offsets(self._shared[candidates])
        )
        return candidates[
            self._similarity.is_reached(
                overlap, self._sizes[candidates] + self._sizes[doc]
            )
        ]


def find_spanning_links(
    rows: pa.Table, similarity: SimilarityConfig, min_matches: int
) -> pa.Table:
    """Return edges between ``component`` values that connect all similar documents in a tile.

    Documents that are already connected are not compared, so a cluster of near-duplicates costs
    one comparison per document, and there are fewer edges than documents. Pairs with the same
    positive ``side`` are handled by another tile.
    """
    index = TileIndex(rows, similarity, min_matches)
    components = rows["component"].to_numpy().copy()
    sides = rows["side"].to_numpy()
    for doc in range(1, rows.num_rows):
        is_eligible = (components != components[doc]) & (
            (sides != sides[doc]) | (sides == 0)
        )
        candidates = index.colliding(
            doc, np.flatnonzero(index.posted_before(doc) & is_eligible)
        )
        batch_size = 1
        while len(candidates):
            for component in set(
                components[index.confirmed(doc, candidates[:batch_size])].tolist()
            ):
                components[components == components[doc]] = component
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            candidates = candidates[components[candidates] != components[doc]]
    labels, first_rows = np.unique(rows["component"].to_numpy(), return_index=True)
    _, root_indices, group_ids = np.unique(
        components[first_rows], return_index=True, return_inverse=True
    )
    roots = labels[root_indices][group_ids]
    return pa.table(
        [labels[labels != roots], roots[labels != roots]], schema=LINK_SCHEMA
    )
