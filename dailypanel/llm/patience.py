"""Patience alignment of two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (sorted by their first numbers) whose second numbers rise."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int | None] = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before.append(ends[at - 1] if at else None)
        tails[at:at + 1] = [b]
        ends[at:at + 1] = [i]
    chain, i = [], ends[-1] if ends else None
    while i is not None:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def aligned(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Positions of equal elements that keep their order in both sequences.

    Equal ends are matched first. Elements that occur once in each sequence are
    anchors; the longest chain of anchors in the same order stays, and the gaps between them
    are aligned in the same way, until a gap has neither.
    """
    found: list[tuple[int, int]] = []
    open_gaps = [(0, len(a), 0, len(b))]
    while open_gaps:
        a0, a1, b0, b1 = open_gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _longest_increasing([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        for i, j in anchors:
            open_gaps.append((a0, i, b0, j))
            found.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            open_gaps.append((a0, a1, b0, b1))
    return sorted(found)
