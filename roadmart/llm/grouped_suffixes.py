"""Suffix arrays by grouping suffixes that share their longest Lyndon prefix."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in order, in linear time.

    Groups are worked through from the highest.  A group's prefix lengthens the prefixes
    of the nearest earlier suffixes in lower groups, and those move up into groups of
    their own behind the rest of theirs.  Once all groups stand, walking the suffixes in
    ascending order places, for each, the ones whose Lyndon prefix ends where it starts.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, smaller = [0] * n, [0] * n, [0] * n, [-1] * (n + 1)
    for at, s in enumerate(order):
        place[s] = at
        group[s] = group[order[at - 1]] if at and text[order[at - 1]] == text[s] else at
        size[group[s]] += 1
    end = n - 1
    while end >= 0:
        low = group[order[end]]
        times: dict[int, int] = {}
        for s in sorted(order[low:end + 1]):
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, k in times.items():
            moved.setdefault((k, group[p]), []).append(p)
        for (_, old), members in sorted(moved.items(), reverse=True):
            size[old] -= len(members)
            new = old + size[old]
            for at, p in enumerate(members, new):
                q, was = order[at], place[p]
                order[at], order[was], place[p], place[q] = p, q, at, was
            for p in members:
                group[p] = new
            size[new] = len(members)
        end = low - 1
    free, out = list(range(n)), [0] * n
    for at in range(-1, n):
        start = out[at] if at >= 0 else n
        s = start - 1
        while s != smaller[start]:
            out[free[group[s]]] = s
            free[group[s]] += 1
            s = smaller[s]
    return out
