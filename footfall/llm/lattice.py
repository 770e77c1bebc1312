"""Array-backed lattice of all subword segmentations for a batch of words.

A node is a byte position in a word, and an edge is a piece that starts there. Each edge stores its
probability conditional on its source node, accounting for the total weight of all continuations.
The product along a full path is therefore the probability of that segmentation, and the product
along a prefix is the total probability of all its completions.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    mix64,
    counts_to_offsets,
)
from footfall.llm.vocabulary import Vocabulary

END = -1


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice in compressed sparse row (CSR) layout.

    Each word has an ``entry`` node. A node's edges run from ``first[node]`` to ``first[node + 1]``.
    Each edge has a ``piece``, a ``length`` in bytes, a ``target`` node or ``END``, a log probability
    (``log_chance``), and an inclusive cumulative probability within its node (``ceiling``).
    """

    entry: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    target: np.ndarray
    log_chance: np.ndarray
    ceiling: np.ndarray

    @classmethod
    def build(cls, words: pa.Array, vocabulary: Vocabulary, alpha: float) -> "Lattice":
        """Build the lattice for a batch of words.

        A segmentation's weight is the product of its piece probabilities, raised to ``alpha``.
        """
        data, offsets = flatten_binary_column(words)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        # Number nodes backwards from the word ends, so each edge's target precedes its source.
        positions = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        position_to_node = np.empty(len(data) + 1, np.intp)
        position_to_node[positions] = np.arange(len(data))
        entry_nodes = position_to_node[offsets[:-1]]
        remaining_bytes = remaining_bytes[positions]
        position_to_node[offsets] = END

        edge_offsets, piece_ids, lengths = _build_edges(
            data, positions, remaining_bytes, vocabulary
        )
        targets = position_to_node[
            np.repeat(positions, np.diff(edge_offsets)) + lengths
        ]
        level_offsets = counts_to_offsets(np.bincount(remaining_bytes)[1:])
        log_probs = _compute_conditional_log_probs(
            alpha * vocabulary.log_chances[piece_ids],
            edge_offsets,
            targets,
            level_offsets,
        )
        return cls(
            entry_nodes,
            edge_offsets,
            piece_ids,
            lengths,
            targets,
            log_probs,
            _compute_cumulative_probs(log_probs, edge_offsets),
        )

    def descend(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
        sampled_edges: np.ndarray,
    ) -> None:
        """Sample a path from each node to the end of its word, using the edge probabilities.

        Each edge is written to ``sampled_edges`` at its starting byte position. Each random draw
        depends only on the path's seed and that position.
        """
        while len(nodes):
            draws = (
                mix64(seeds + positions.view(np.uint64) * GOLDEN_RATIO_64) >> 11
            ).view(np.int64) * 2.0**-53
            edges = self.first[nodes]
            pending = np.flatnonzero(draws >= self.ceiling[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self.ceiling[edges[pending]]]
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END)
            nodes = nodes[active]
            positions = (positions + self.length[edges])[active]
            seeds = seeds[active]


def _build_edges(
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each node's edges, longest piece first, with a byte fallback if no piece matches."""
    matches = list(vocabulary.matches(data, positions, remaining_bytes))
    degree = np.zeros(len(positions), np.intp)
    for _, nodes, _ in matches:
        degree[nodes] += 1
    unmatched_nodes = np.flatnonzero(degree == 0)
    matches.append(
        (1, unmatched_nodes, vocabulary.byte_pieces[data[positions[unmatched_nodes]]])
    )

    edge_offsets = counts_to_offsets(np.maximum(degree, 1))
    piece_ids = np.empty(edge_offsets[-1], np.int32)
    lengths = np.empty(edge_offsets[-1], np.int16)
    next_slot = edge_offsets[1:] - 1
    for length, nodes, matched_pieces in matches:
        edges = next_slot[nodes]
        piece_ids[edges], lengths[edges], next_slot[nodes] = (
            matched_pieces,
            length,
            edges - 1,
        )
    return edge_offsets, piece_ids, lengths


def _compute_conditional_log_probs(
    log_weights: np.ndarray,
    edge_offsets: np.ndarray,
    targets: np.ndarray,
    level_offsets: np.ndarray,
) -> np.ndarray:
    """Run the backward pass, converting edge log weights to per-node log probabilities in place."""
    log_beta = np.zeros(len(edge_offsets))
    degree = np.diff(edge_offsets)
    for start, stop in pairwise(level_offsets.tolist()):
        edges = slice(edge_offsets[start], edge_offsets[stop])
        sources = np.repeat(np.arange(stop - start), degree[start:stop])
        scores = log_weights[edges] + log_beta[targets[edges]]
        max_scores = np.maximum.reduceat(
            scores, edge_offsets[start:stop] - edge_offsets[start]
        )
        log_beta[start:stop] = max_scores + np.log(
            np.bincount(sources, np.exp(scores - max_scores[sources]))
        )
        log_weights[edges] = scores - log_beta[start:stop][sources]
    return log_weights


def _compute_cumulative_probs(
    log_probs: np.ndarray, edge_offsets: np.ndarray
) -> np.ndarray:
    """Return cumulative edge probabilities within each node.

    Each node's last value is infinite, so rounding error can't push a draw past its last edge.
    """
    cdf = np.exp(log_probs)
    cdf[edge_offsets[1:] - 1] = np.inf
    edges = edge_offsets[:-1]
    while len(edges := edges[cdf[edges] < np.inf] + 1):
        cdf[edges] += cdf[edges - 1]
    return cdf
