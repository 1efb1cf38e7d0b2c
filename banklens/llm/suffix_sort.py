"""Suffix sorting by linear grouping.

The Lyndon prefix of a suffix ends where the next smaller suffix begins. Suffixes with
equal Lyndon prefixes form a group, and groups sort as their prefixes do. Two passes
sort all suffixes without renaming or recursion: the first refines groups from the
highest to the lowest, the second emits each group's members in their order.
"""

from __future__ import annotations

from collections import Counter, defaultdict


def _initial_groups(text: str) -> tuple[list[int], list[int], dict[int, int]]:
    """Suffixes by first character, the start of each suffix's group, and the end of each group."""
    order = sorted(range(len(text)), key=text.__getitem__)
    starts, ends, start = [0] * len(text), {}, 0
    for rank, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = rank
        starts[i] = start
        ends[start] = rank
    return order, starts, ends


def _group_by_lyndon_prefix(text: str) -> tuple[list[int], list[int]]:
    """Start of each suffix's group in suffix order, and each suffix's previous smaller suffix (or -1).

    Once a group comes up, its prefix is final. The previous smaller suffix of each
    member has a Lyndon prefix that goes on with the member's, so it moves to a new group
    just above its old one; the more members point to it, the higher it goes.
    """
    order, starts, ends = _initial_groups(text)
    ranks = [0] * len(text)
    for rank, i in enumerate(order):
        ranks[i] = rank
    smaller = [-1] * len(text)
    top = len(text) - 1
    while top >= 0:
        start = starts[order[top]]
        members = sorted(order[start : top + 1])
        for i in members:
            j = i - 1
            while j >= 0 and starts[j] >= start:
                j = smaller[j]
            smaller[i] = j
        pointed = Counter(map(smaller.__getitem__, members))
        pointed.pop(-1, None)
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in pointed.items():
            moves[-times, starts[j]].append(j)
        for _, old in sorted(moves) if len(moves) > 1 else moves:
            moving = moves[_, old]
            last = end = ends[old]
            for j in moving:
                other, rank = order[end], ranks[j]
                order[rank], order[end] = other, j
                ranks[other], ranks[j] = rank, end
                end -= 1
            if end >= old:
                ends[old] = end
            for j in moving:
                starts[j] = end + 1
            ends[end + 1] = last
        top = start - 1
    return starts, smaller


def suffix_array(text: str) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order of the suffixes.

    A suffix is its Lyndon prefix followed by the next smaller suffix. So when suffixes
    are visited in ascending order, those that end in the visited one take the next free
    places of their groups.
    """
    text += "\0"  # smaller than all else; for texts that hold it, order among equal ends is by position
    free, smaller = _group_by_lyndon_prefix(text)
    array: list[int] = [-1] * len(text)
    next_free = list(range(len(text)))
    placed = bytearray(len(text))
    last = len(text) - 1
    array[free[last]], placed[last] = last, 1
    next_free[free[last]] += 1
    for rank in range(len(text)):
        j = array[rank] - 1
        while j >= 0 and not placed[j]:
            place = next_free[free[j]]
            next_free[free[j]] = place + 1
            array[place], placed[j] = j, 1
            j = smaller[j]
    return array[1:]
