"""Context-tree weighting over byte contexts, with every byte split into eight binary choices.

A node is a context of the last d bytes together with the bits of the next byte
known so far; it holds how often a 0 and a 1 followed. Its Krichevsky-Trofimov
estimate is mixed with those of all deeper contexts, weighted by how well each
explains the counts.

Contexts are keys of six bytes: the previous byte first, then the ones before
it, the next byte last. The tree is cut below depth 2, so that each pair of
previous bytes is one independent branch; ``top_levels`` joins the branches.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
NODES = 256  # binary nodes of one byte, numbered as in a heap from 1


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by 8."""
    product = np.ones_like(x)
    for i in range(8):
        product = product * np.where(x < 8, x + i, 1.0)
    y = np.where(x < 8, x + 8, x)
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y)
            - 1 / (360 * y**3) + 1 / (1260 * y**5)) - np.log(product)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives a sequence with these counts."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1)
            - np.log(np.pi))


class Branch:
    """Nodes of depth 2 to DEPTH over distinct keys that share their first two bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        nexts, contexts = keys & 255, keys >> 8
        # Rows: one per key and bit.
        bits = np.arange(8)
        self.heap = ((nexts[:, None] + 256) >> (8 - bits)).ravel()
        self.bit = ((nexts[:, None] >> (7 - bits)) & 1).ravel()
        weight = np.repeat(counts.astype(float), 8)
        self.levels, below = [], None
        for depth in range(DEPTH, 1, -1):
            node_keys = np.repeat(contexts >> 8 * (DEPTH - depth), 8) * NODES + self.heap
            nodes, row_node = np.unique(node_keys, return_inverse=True)
            ones = np.bincount(row_node, weight * self.bit, len(nodes))
            zeros = np.bincount(row_node, weight, len(nodes)) - ones
            own = log_estimate(zeros, ones)
            if below is None:
                mixed = own
            else:
                lower, lower_mixed = below
                parent = np.searchsorted(nodes, (lower // NODES >> 8) * NODES + lower % NODES)
                children = np.bincount(parent, lower_mixed, len(nodes))
                mixed = np.logaddexp(own, children) - np.log(2)
            self.levels.append((np.exp(own - np.log(2) - mixed), zeros, ones, row_node))
            below = nodes, mixed
        nodes, mixed = below
        # What the levels above need: per binary node, the two counts and the mixed probability.
        self.summary = np.zeros((3, NODES))
        self.summary[:, nodes % NODES] = zeros, ones, mixed

    def log10_probability(self, previous: int, top: tuple) -> np.ndarray:
        """Per key: the log10 probability of its next byte, mixed over all depths."""
        chance = None
        for share, zeros, ones, row_node in self.levels:
            own = estimate(zeros[row_node], ones[row_node], self.bit)
            chance = own if chance is None else share[row_node] * own + (
                1 - share[row_node]) * chance
        shares, zeros, ones, root_share, root_zeros, root_ones = top
        h = self.heap
        own = estimate(zeros[previous, h], ones[previous, h], self.bit)
        chance = shares[previous, h] * own + (1 - shares[previous, h]) * chance
        own = estimate(root_zeros[h], root_ones[h], self.bit)
        chance = root_share[h] * own + (1 - root_share[h]) * chance
        return np.log10(chance).reshape(-1, 8).sum(1)


def estimate(zeros: np.ndarray, ones: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (np.where(bit == 1, ones, zeros) + 0.5) / (zeros + ones + 1)


def top_levels(summaries: dict[int, np.ndarray]) -> tuple:
    """Weights and counts at depth 1 and 0, from the branch summaries added up per previous byte."""
    zeros, ones, children = (np.zeros((256, NODES)) for _ in range(3))
    for previous, s in summaries.items():
        zeros[previous], ones[previous], children[previous] = s
    own = log_estimate(zeros, ones)
    mixed = np.logaddexp(own, children) - np.log(2)
    root_zeros, root_ones = zeros.sum(0), ones.sum(0)
    root_own = log_estimate(root_zeros, root_ones)
    root_mixed = np.logaddexp(root_own, mixed.sum(0)) - np.log(2)
    return (np.exp(own - np.log(2) - mixed), zeros, ones,
            np.exp(root_own - np.log(2) - root_mixed), root_zeros, root_ones)
