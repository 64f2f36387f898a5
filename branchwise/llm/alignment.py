"""Patience alignment of two sequences of words."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by rising first place, whose second places rise as well."""
    tails: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for at, (_, second) in enumerate(pairs):
        pile = bisect_left(tails, second)
        tails[pile : pile + 1] = [second]
        before.append(tops[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [at]
    chain, at = [], tops[-1] if tops else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def patience(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Places of equal words in both sequences, rising on both sides.

    Equal words at both ends of a gap are matched first.  Then words that
    occur once on each side anchor it, and the gaps between the anchors are
    aligned in turn; a gap without such words stays open.
    """
    matched = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and left[a] == right[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(left[a:b]), Counter(right[c:d])
        places = {right[j]: j for j in range(c, d) if there[right[j]] == 1}
        anchors = longest_rising([(i, places[left[i]]) for i in range(a, b) if here[left[i]] == 1 and left[i] in places])
        if anchors:
            matched += anchors
            ends = [*anchors, (b, d)]
            starts = [(a, c), *((i + 1, j + 1) for i, j in anchors)]
            gaps += [(i, k, j, m) for (i, j), (k, m) in zip(starts, ends, strict=True) if i < k and j < m]
    return sorted(matched)
