"""Linear suffix sorting by groups of equal Lyndon prefixes.

Suffixes start grouped by their first letter. Groups are processed from the
highest down: every suffix points to the nearest earlier suffix of a lower
group, and a suffix that is pointed at moves behind the others of its group,
the further the more pointers it has. That leaves the suffixes grouped by
their longest Lyndon prefix. One pass in ascending order then places every
suffix, each group being filled from its start; nothing is renamed or sorted
recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(letters: np.ndarray) -> list[int]:
    """The starts of all suffixes of a text in ascending order; a suffix sorts before those it begins.

    Letters are whole numbers from 0, best without large gaps.
    """
    n = len(letters)
    first = np.argsort(letters, kind="stable")
    counts = np.bincount(letters)
    members = first.tolist()  # suffixes group by group
    place = np.argsort(first).tolist()  # where a suffix stands in it
    group = (np.cumsum(counts) - counts)[letters].tolist()  # where its group begins
    size = {g: c for g, c in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()) if c}
    before = [-1] * n
    end = n
    while end:
        start = group[members[end - 1]]
        if end - start == 1:  # a suffix alone in its group moves at most one other
            i, end = members[start], start
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                own, at = group[j], place[j]
                size[own] -= 1
                last = own + size[own]
                other = members[last]
                members[last], members[at] = j, other
                place[j], place[other] = last, at
                group[j], size[last] = last, 1
            continue
        pointed: dict[int, int] = {}
        for i in sorted(members[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = start
        if len(pointed) == 1:
            levels = [list(pointed)]
        else:
            by_count: dict[int, list[int]] = {}
            for j, times in pointed.items():
                by_count.setdefault(times, []).append(j)
            levels = [by_count[times] for times in sorted(by_count, reverse=True)]
        for level in levels:
            moved: dict[int, list[int]] = {}
            for j in level:
                own = group[j]
                size[own] -= 1
                last, at = own + size[own], place[j]
                other = members[last]
                members[last], members[at] = j, other
                place[j], place[other] = last, at
                moved.setdefault(own, []).append(j)
            for own, those in moved.items():
                begin = own + size[own]
                size[begin] = len(those)
                for j in those:
                    group[j] = begin
    # the last suffix comes first among those that it begins; from there on each placed suffix places its predecessors
    order, placed = [-1] * n, [False] * n
    fill = {g: g for g in set(group)}

    def place_from(s: int) -> None:
        while s >= 0 and not placed[s]:
            g = group[s]
            order[fill[g]] = s
            fill[g] += 1
            placed[s] = True
            s = before[s]
    place_from(n - 1)
    for at in range(n):
        place_from(order[at] - 1)
    return order
