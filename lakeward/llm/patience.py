"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs ``(i, j)`` of aligned words, increasing in both sequences.

    Words that occur exactly once on each side are anchors. Their longest increasing subsequence
    is kept, and the process repeats within each gap, where more words are unique. A gap with no
    unique shared word is anchored on the first occurrences of its least frequent shared word.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(_places(text, left), _places(template, right))
        )
        if anchors:
            aligned += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            new_gaps = (
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(boundaries)
            )
            gaps += filter(all, new_gaps)
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _places(words: Sequence[Hashable], span: range) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    left: dict[Hashable, list[int]], right: dict[Hashable, list[int]]
) -> list[Pair]:
    shared = [
        (positions, right[word]) for word, positions in left.items() if word in right
    ]
    unique = [
        (left_pos[0], right_pos[0])
        for left_pos, right_pos in shared
        if len(left_pos) == len(right_pos) == 1
    ]
    if unique or not shared:
        return unique
    left_pos, right_pos = min(shared, key=lambda pair: len(pair[0]) + len(pair[1]))
    return [(left_pos[0], right_pos[0])]
