"""Suffix sorting in linear time by grouping suffixes, without renaming and recursion.

A suffix belongs to the group of its longest prefix that is a Lyndon word, a
word smaller than all of its own suffixes.  The groups are found first, from the
largest to the smallest: a group's word is appended to the word of the nearest
smaller suffix before each member, which thereby moves to a larger group.  Within
a group the order is that of what follows the word, a smaller suffix; so one pass
from the smallest suffix up puts every suffix in its final place.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of integers, smallest suffix first."""
    n = len(symbols) + 1
    names = np.zeros(n, dtype=np.int64)  # the last suffix is empty and the smallest
    names[:-1] = np.unique(symbols, return_inverse=True)[1] + 1
    slots = np.argsort(names, kind="stable")
    sizes = np.bincount(names)
    first_slot = np.cumsum(sizes) - sizes
    order = slots.tolist()  # suffixes by group; a group's members are neighbours
    place = np.empty(n, dtype=np.int64)
    place[slots] = np.arange(n)
    place = place.tolist()  # where each suffix stands in order
    group = first_slot[names].tolist()  # a group is named by its first slot
    size = dict(zip(first_slot.tolist(), sizes.tolist()))
    before = [-1] * n  # nearest earlier suffix of a smaller group
    end = n
    while end > 1:
        # The largest group that is not done ends where the done ones begin.
        own = group[order[end - 1]]
        if end - own == 1:
            i = order[own]
            j = i - 1
            while j >= 0 and group[j] > own:
                j = before[j]
            before[i] = j
            if j >= 0:
                _raise(j, order, place, group, size)
        else:
            met: dict[int, int] = {}
            for i in sorted(order[own:end]):
                j = i - 1
                while j >= 0 and group[j] >= own:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    met[j] = met.get(j, 0) + 1
            if met:
                _raise_all(met, order, place, group, size)
        end = own
    return np.array(_emit(n, order, group, before)[1:], dtype=np.int64)


def _raise(j: int, order: list[int], place: list[int], group: list[int], size: dict[int, int]) -> None:
    """Move one suffix to a new group right after its own."""
    own = group[j]
    count = size[own]
    if count > 1:
        size[own] = count - 1
        last = own + count - 1
        at, other = place[j], order[last]
        order[at], place[other] = other, at
        order[last], place[j], group[j] = j, last, last
        size[last] = 1


def _raise_all(met: dict[int, int], order: list[int], place: list[int], group: list[int], size: dict[int, int]) -> None:
    """Move suffixes to new groups after their own, one for each number of words appended; more words, a later group."""
    together: dict[tuple[int, int], list[int]] = {}
    for j, times in met.items():
        together.setdefault((-times, group[j]), []).append(j)
    for (_, own), members in sorted(together.items()):
        left = size[own] - len(members)
        if not left:
            continue  # the whole group moves, which changes nothing
        size[own] = left
        start = last = own + left
        moving = set(members)
        for j in members:
            # Fill the slots behind the members that stay.
            at = place[j]
            if at < start:
                while order[last] in moving:
                    last += 1
                other = order[last]
                order[at], place[other] = other, at
                order[last], place[j] = j, last
                last += 1
        for j in members:
            group[j] = start
        size[start] = len(members)


def _emit(n: int, order: list[int], group: list[int], before: list[int]) -> list[int]:
    """Final order: each suffix places those that end, word by word, where it begins."""
    final = [-1] * n
    free = list(range(n))  # next free slot of each group
    done = bytearray(n)
    final[0] = n - 1
    done[n - 1] = 1
    for k in range(n):
        j = final[k] - 1
        while j >= 0 and not done[j]:
            own = group[j]
            final[free[own]] = j
            free[own] += 1
            done[j] = 1
            j = before[j]
    return final
