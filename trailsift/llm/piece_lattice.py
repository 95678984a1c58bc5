"""Forward filtering and backward sampling over the lattice of a piece vocabulary (Kudo, 2018).

No piece can span two bytes that are never adjacent within a piece, so a text splits into short
segments with independent lattices. The forward pass runs once per distinct segment in a batch,
and a path is then sampled independently for each occurrence of that segment.
"""

from typing import NamedTuple

import numpy as np

from trailsift.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    build_predecessor_search,
    uniform,
)
from trailsift.llm.texts import Segments, TextBuffer


class PieceTrie:
    """Trie of reversed piece bytes. Node 0 is the root and also the sentinel for a missing child."""

    def __init__(self, piece_to_id: dict[bytes, int]):
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in piece_to_id:
            node = 0
            for byte in reversed(piece):
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = list(piece_to_id.values())

        keys = np.array(list(edges))
        parents, edge_bytes = np.divmod(keys, 256)
        self.neighbours = np.zeros(1 << 16, bool)
        self.neighbours[(edge_bytes << 8 | edge_bytes[parents - 1])[parents > 0]] = True
        self._keys = np.sort(keys)
        self._children = np.argsort(keys) + 1
        self._find = build_predecessor_search(self._keys, len(self.piece_at) << 8)

    def children(self, nodes: np.ndarray, edge_bytes: np.ndarray) -> np.ndarray:
        keys = nodes << 8 | edge_bytes
        edges = self._find(keys)
        return self._children[edges] * (self._keys[edges] == keys)


class Lattice(NamedTuple):
    """Segmentation lattice with a node after each byte of each segment, and its incoming edges.

    Nodes below ``len(last_nodes)`` are segment start nodes. A node's edges are contiguous, longest
    piece first, and ``reach`` holds their cumulative probability conditional on the node.
    """

    last_nodes: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    sources: np.ndarray
    reach: np.ndarray


def _find_piece_matches(
    trie: PieceTrie, data: np.ndarray, ends: np.ndarray, depths: np.ndarray
) -> list:
    """Return the end nodes and ids of the matching pieces for each piece length, starting at 1."""
    matches = []
    nodes = np.flatnonzero(depths)
    states = np.zeros(len(nodes), np.int64)
    while len(nodes):
        length = len(matches) + 1
        states = trie.children(states, data[ends[nodes] - length])
        pieces = trie.piece_at[states]
        hits = np.flatnonzero(pieces >= 0)
        matches.append((nodes[hits], pieces[hits]))
        active = np.flatnonzero((states > 0) & (depths[nodes] > length))
        nodes, states = nodes[active], states[active]
    return matches


def filter_forward(
    trie: PieceTrie, log_weights: np.ndarray, segments: TextBuffer
) -> Lattice:
    """Run the forward pass, summing the weights of all paths to each node one byte at a time.

    Nodes are numbered by depth, so each step processes one contiguous slice across all segments.
    """
    sizes = np.diff(segments.offsets)
    longest_first = np.argsort(-sizes, kind="stable")
    layer_sizes = np.bincount(sizes)[::-1].cumsum()[::-1]
    layer_offsets, (depths, ranks) = lengths_to_offsets(layer_sizes), expand_ranges(
        layer_sizes
    )
    matches = _find_piece_matches(
        trie, segments.data, segments.offsets[longest_first][ranks] + depths, depths
    )

    degrees = np.zeros(len(depths), np.int64)
    for nodes, _ in matches:
        degrees[nodes] += 1
    first_edges = lengths_to_offsets(degrees)
    pieces, lengths, sources = np.empty((3, first_edges[-1]), np.int32)
    next_slot = first_edges[1:] - 1
    for length, (nodes, piece_ids) in enumerate(matches, 1):
        edges = next_slot[nodes]
        pieces[edges], lengths[edges] = piece_ids, length
        sources[edges] = layer_offsets[depths[nodes] - length] + ranks[nodes]
        next_slot[nodes] = edges - 1

    forward = np.zeros(len(depths))
    cdf = np.empty(len(pieces))
    for start, end in zip(layer_offsets[1:-1].tolist(), layer_offsets[2:].tolist()):
        edges = slice(first_edges[start], first_edges[end])
        group_starts = first_edges[start:end] - edges.start
        fan_in = degrees[start:end]
        path_scores = forward[sources[edges]] + log_weights[pieces[edges]]
        maxima = np.maximum.reduceat(path_scores, group_starts)
        weights = np.exp(path_scores - maxima.repeat(fan_in))
        totals = np.add.reduceat(weights, group_starts)
        forward[start:end], cdf[edges] = maxima + np.log(
            totals
        ), weights / totals.repeat(fan_in)
    for position in range(1, degrees.max() - 1):
        edges = first_edges[np.flatnonzero(degrees > position + 1)] + position
        cdf[edges] += cdf[edges - 1]
    cdf[first_edges[len(sizes) + 1 :] - 1] = 1.0

    last_nodes = np.empty(len(sizes), np.int64)
    last_nodes[longest_first] = np.arange(len(sizes))
    return Lattice(
        last_nodes + layer_offsets[sizes], first_edges, pieces, lengths, sources, cdf
    )


def sample_backward(
    lattice: Lattice, segments: Segments, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled piece ids of all texts and each text's offsets into them.

    Each random draw depends only on the text's key and the position in that text, not on the batch.
    """
    text_starts = segments.byte_offsets[segments.text_offsets]
    shifted_keys = row_keys.view(np.int64) - text_starts[:-1]
    keys = np.repeat(shifted_keys, np.diff(segments.text_offsets))
    nodes = lattice.last_nodes[segments.kinds]
    ends = segments.byte_offsets[1:]
    piece_by_start = np.full(text_starts[-1], -1, np.int32)
    while len(nodes):
        draws = uniform(keys + ends)
        edges = lattice.first_edges[nodes]
        pending = np.flatnonzero(draws > lattice.reach[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] > lattice.reach[edges[pending]]]
        nodes = lattice.sources[edges]
        ends = ends - lattice.lengths[edges]
        piece_by_start[ends] = lattice.pieces[edges]
        active = np.flatnonzero(nodes >= len(lattice.last_nodes))
        nodes = nodes[active]
        ends = ends[active]
        keys = keys[active]
    starts = np.flatnonzero(piece_by_start >= 0)
    return piece_by_start[starts], starts.searchsorted(text_starts)


def sample_pieces(
    trie: PieceTrie, log_weights: np.ndarray, texts: TextBuffer, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation per text, with probability proportional to its product of weights."""
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int32), texts.offsets
    segments = Segments.of(
        texts, ~trie.neighbours[data[:-1].astype(np.uint16) << 8 | data[1:]]
    )
    return sample_backward(
        filter_forward(trie, log_weights, segments.distinct), segments, row_keys
    )
