"""Byte-pair merging of many short symbol sequences at once, on ragged arrays.

All sequences lie end to end in one array. Each step finds every sequence's
lowest-ranked adjacent pair and applies it in all sequences simultaneously, so
the number of steps follows the longest merge history, not the number of
sequences.
"""

from __future__ import annotations

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Ranked pair merges: (left, right) becomes ``merged``, lowest rank first.

    A symbol is ``early`` when some pair that contains it ranks before the merge
    that made it. Its merges are applied one at a time, leftmost first, because a
    new pair may take precedence over the remaining equal pairs; all other merges
    are applied to every non-overlapping occurrence in one step.
    """

    def __init__(self, left, right, merged, rank, n_symbols: int):
        left, right, merged = (np.asarray(x, np.int64) for x in (left, right, merged))
        rank = np.asarray(rank, np.int32)
        keys = left * n_symbols + right
        order = np.argsort(keys)
        self.n_symbols = n_symbols
        self.keys, self.merged, self.rank = keys[order], merged[order], rank[order]
        self.rank_at = np.append(self.rank, np.int32(NO_MERGE))  # entry -1: no such pair
        made_at = np.full(n_symbols, -1, np.int64)
        made_at[merged] = rank
        self.early = np.zeros(n_symbols, bool)
        for part in (left, right):
            self.early[part[rank < made_at[part]]] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        keys = left * self.n_symbols + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, at, -1)


def merge_ranked(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence to the end; returns the surviving symbols and their counts.

    ``symbols`` holds the sequences one after the other, ``lengths`` their sizes.
    Empty sequences stay empty.
    """
    lengths = np.asarray(lengths, np.int64)
    symbols = np.asarray(symbols, np.int64).copy()
    owner = np.repeat(np.arange(len(lengths)), lengths)
    done_symbols, done_owner = [], []

    def pairs_at(i):
        """Table entries of the pairs that begin at positions i."""
        out = np.full(len(i), -1)
        inner = np.flatnonzero(i + 1 < len(symbols))
        inner = inner[owner[i[inner]] == owner[i[inner] + 1]]
        out[inner] = table.find(symbols[i[inner]], symbols[i[inner] + 1])
        return out

    entry = pairs_at(np.arange(len(symbols)))
    while len(symbols):
        rank = table.rank_at[entry]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[first, len(owner)])
        lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
        open_ = lowest != NO_MERGE
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_owner.append(owner[~open_])
            symbols, owner, entry = symbols[open_], owner[open_], entry[open_]
            rank, lowest = rank[open_], lowest[open_]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == lowest)
        # In a run of overlapping pairs (aaaa), every second one merges, from the left.
        run = np.r_[True, np.diff(at) != 1]
        run_start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        keep = (np.arange(len(at)) - run_start) % 2 == 0
        new_owner = np.r_[True, owner[at][1:] != owner[at][:-1]]
        keep &= new_owner | ~table.early[table.merged[entry[at]]]
        at = at[keep]
        symbols[at] = table.merged[entry[at]]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        now = np.cumsum(left) - 1
        symbols, owner, entry = symbols[left], owner[left], entry[left]
        at = now[at]
        for changed in (at, at[at > 0] - 1):
            entry[changed] = pairs_at(changed)
    if not done_symbols:
        return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
    symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.bincount(owner, minlength=len(lengths))
