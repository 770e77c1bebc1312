"""Sample distinct segmentations of a text using A* search with Gumbel noise.

Adding independent Gumbel noise to each segmentation's log probability and taking the top k samples
without replacement (Kool, van Hoof and Welling, 2019). The noise is sampled top-down (Maddison,
Tarlow and Minka, 2014): a set of segmentations gets the key (perturbed log probability) of its best
member. This heuristic is exact, so the search pops segmentations in order with no wasted expansion.

A set's best member is distributed as an ordinary sample from that set. These draws dominate the
cost, so they are precomputed per batch, and the search uses them for any words it hasn't fixed.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from footfall.llm.lattice import END, Lattice


class Sample(NamedTuple):
    """A segmentation's edges, log probability and log inclusion probability."""

    edges: np.ndarray
    log_chance: float
    log_inclusion: float


class _Branch(NamedTuple):
    """The set of segmentations that follow ``path`` for ``step`` edges and then take ``edge``.

    If ``edge`` is None, the set holds those that diverge from the path at or after ``step``.
    ``rest`` stores the log probability of the path's suffix from each step.
    """

    path: np.ndarray
    rest: np.ndarray
    step: int
    edge: int | None = None


class GumbelSearch:
    """Top-k search for one text. Its priority queue holds disjoint sets of unseen segmentations."""

    def __init__(self, lattice: Lattice, seed: int) -> None:
        self._lattice = lattice
        self._random = Random(seed)
        self._agenda: list[tuple[float, int, _Branch]] = []
        self._arrivals = count()

    def top(self, draws: Sequence[np.ndarray]) -> list[Sample]:
        """Return the top ``len(draws)`` segmentations by descending key, or all if fewer exist.

        A draw has one entry per byte of the text: the edge that starts there, or a negative number.
        """
        results = []
        key, branch = self._gumbel(), None
        for draw in draws:
            path = draw[draw >= 0] if branch is None else self._complete(branch, draw)
            suffix_log_probs = np.zeros(len(path) + 1)
            self._lattice.log_chance.take(path)[::-1].cumsum(
                out=suffix_log_probs[-2::-1]
            )
            results.append((path, suffix_log_probs.item(0)))
            prefix_length = 0 if branch is None else branch.step + 1
            if suffix_log_probs.item(prefix_length) < 0:
                self._push(_Branch(path, suffix_log_probs, prefix_length), below=key)
            if not self._agenda:
                return [Sample(path, log_prob, 0.0) for path, log_prob in results]
            key, branch = self._pop()
        # The key now belongs to the best excluded segmentation, so it is the inclusion threshold.
        return [
            Sample(path, log_prob, _log_survival(key - log_prob))
            for path, log_prob in results
        ]

    def _gumbel(self) -> float:
        return -math.log(-math.log((self._random.getrandbits(52) + 0.5) / 2**52))

    def _log_mass(self, branch: _Branch) -> float:
        suffix_log_prob = branch.rest.item(branch.step)
        prefix_log_prob = branch.rest.item(0) - suffix_log_prob
        if branch.edge is None:
            return prefix_log_prob + math.log(-math.expm1(suffix_log_prob))
        return prefix_log_prob + self._lattice.log_chance.item(branch.edge)

    def _push(self, branch: _Branch, below: float) -> None:
        """Enqueue a branch with a Gumbel key located at its log mass and truncated at ``below``."""
        untruncated = self._log_mass(branch) + self._gumbel()
        key = min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))
        heapq.heappush(self._agenda, (-key, next(self._arrivals), branch))

    def _pop(self) -> tuple[float, _Branch]:
        """Pop the highest key and the branch where its segmentation diverges from an earlier one.

        The set is split one step at a time. One child, sampled by its mass, inherits the key.
        """
        negated_key, _, branch = heapq.heappop(self._agenda)
        while branch.edge is None:
            children = self._split(branch)
            if len(children) > 1:
                children.sort(key=lambda child: self._log_mass(child) + self._gumbel())
            branch = children.pop()
            for child in children:
                self._push(child, below=-negated_key)
        return -negated_key, branch

    def _split(self, branch: _Branch) -> list[_Branch]:
        path, suffix_log_probs, step, _ = branch
        edge_offsets = self._lattice.first
        path_edge = path.item(step)
        end_idx = edge_offsets.searchsorted(path_edge, "right")
        siblings = range(edge_offsets.item(end_idx - 1), edge_offsets.item(end_idx))
        children = [
            _Branch(path, suffix_log_probs, step, edge)
            for edge in siblings
            if edge != path_edge
        ]
        if suffix_log_probs.item(step + 1) < 0:
            children.append(_Branch(path, suffix_log_probs, step + 1))
        return children

    def _complete(self, branch: _Branch, draw: np.ndarray) -> np.ndarray:
        """Sample the rest of the word where the branch starts; copy later words from ``draw``."""
        lattice, word_edges = self._lattice, [branch.edge]
        while (node := lattice.target.item(word_edges[-1])) != END:
            edge = lattice.first.item(node)
            uniform_sample = self._random.random()
            while uniform_sample >= lattice.ceiling.item(edge):
                edge += 1
            word_edges.append(edge)
        prefix = np.concatenate(
            [branch.path[: branch.step], word_edges], dtype=draw.dtype
        )
        suffix = draw[lattice.length.take(prefix).sum() :]
        return np.concatenate([prefix, suffix[suffix >= 0]])


def _log_survival(threshold: float) -> float:
    """Return the log probability that a standard Gumbel variable exceeds ``threshold``."""
    return (
        -threshold
        if threshold > 40
        else math.log(-math.expm1(-math.exp(min(-threshold, 40))))
    )
