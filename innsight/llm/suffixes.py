"""Suffix arrays by grouping suffixes under their Lyndon prefix.

Suffixes start out grouped by first character. Groups are taken in descending
order. Every member of the current group looks for the nearest suffix before it
that still waits in a lower group; that suffix's group prefix then goes on with
the current group's prefix, as often as members point to it, so it moves into a
new group just above its old one. In the end a suffix's group is its longest
Lyndon prefix. The order inside a group is the order of what follows that prefix,
so one pass over the result, smallest suffix first, puts every suffix in place.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order."""
    n = len(text)
    starts: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        starts.setdefault(c, []).append(i)
    members = [starts[c] for c in sorted(starts)]
    count = len(members)
    size, above, below = [1] * count, [*range(1, count), -1], list(range(-1, count - 1))
    group = [0] * n
    for g, found in enumerate(members):
        for i in found:
            group[i] = g
    smaller = [-1] * n
    waits = [True] * n + [True]  # position -1 reads as waiting: nothing stands before the text
    following: list[list[int]] = [[] for _ in range(n + 1)]
    descending = []
    current = count - 1
    while current >= 0:
        inside = [i for i in members[current] if group[i] == current]
        if inside:
            inside.sort()
            descending.append(current)
            members[current] = inside
            length = size[current]
            pointed: dict[int, int] = {}
            for i in inside:
                j = i - 1
                while not waits[j]:
                    j = smaller[j]
                smaller[i] = j
                waits[i] = False
                following[i + length].append(i)
                if j >= 0:
                    pointed[j] = pointed.get(j, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for j, times in pointed.items():
                moved.setdefault((-times, group[j]), []).append(j)
            for times, old in sorted(moved) if len(moved) > 1 else moved:
                new, upper = len(members), above[old]
                members.append(moved[times, old])
                size.append(size[old] - times * length)
                above.append(upper)
                below.append(old)
                below[upper] = above[old] = new
                for j in members[new]:
                    group[j] = new
        current = below[current]
    place = [0] * len(members)
    at = 0
    for g in reversed(descending):
        place[g] = at
        at += len(members[g])
    order = [0] * n
    for j in following[n]:
        order[place[group[j]]] = j
        place[group[j]] += 1
    for i in range(n):
        for j in following[order[i]]:
            g = group[j]
            order[place[g]] = j
            place[g] += 1
    return order
