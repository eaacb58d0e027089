"""Suffix sorting by Lyndon groups, in linear time and without renaming.

Every suffix belongs to the group of its longest Lyndon prefix. Groups are
refined from the highest down: the suffixes before a group's members, found by
pointers to the previous smaller suffix, grow by the group's prefix and move to
a new group just above their old one. The final order of each group then
follows from the order of the suffixes that come right after its prefixes.
"""

from __future__ import annotations

from collections import defaultdict


def sort_suffixes(text: list[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order."""
    size = len(text)
    before = [-1] * size  # previous smaller suffix
    members: dict[int, set[int]] = defaultdict(set)
    for i, symbol in enumerate(text):
        members[symbol].add(i)
    # Groups form a linked list from high to low.
    order = sorted(members, reverse=True)
    names = {symbol: k for k, symbol in enumerate(order)}
    groups = [members[symbol] for symbol in order]
    group_of = [names[symbol] for symbol in text]
    lower, higher = [*range(1, len(groups)), -1], list(range(-1, len(groups) - 1))
    done = [False] * size  # suffixes of the groups processed so far
    current = 0 if groups else -1
    while current >= 0:
        follows: dict[int, int] = {}
        for i in groups[current]:
            done[i] = True
        for i in sorted(groups[current]):
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            if p >= 0:
                follows[p] = follows.get(p, 0) + 1
        # Those followed by the prefix more often are greater, so they move first.
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in follows.items():
            moves.setdefault((-times, group_of[p]), []).append(p)
        for (_, old), moved in sorted(moves.items()):
            if len(moved) == len(groups[old]):
                continue  # the whole group moves, so its place in the list stays
            groups[old].difference_update(moved)
            new, up = len(groups), higher[old]
            groups.append(set(moved))
            lower.append(old)
            higher.append(up)
            lower[up], higher[old] = new, new
            for p in moved:
                group_of[p] = new
        current = lower[current]

    free, at, last = [0] * len(groups), 0, next((k for k in range(len(groups)) if lower[k] < 0), -1)
    while last >= 0:
        free[last] = at
        at += len(groups[last])
        last = higher[last]
    out = [-1] * size
    p = size - 1
    while p >= 0:  # suffixes whose prefix ends with the text
        out[free[group_of[p]]] = p
        free[group_of[p]] += 1
        p = before[p]
    for k in range(size):
        p, stop = out[k] - 1, before[out[k]]
        while p > stop:  # suffixes whose prefix ends where this one begins
            out[free[group_of[p]]] = p
            free[group_of[p]] += 1
            p = before[p]
    return out
