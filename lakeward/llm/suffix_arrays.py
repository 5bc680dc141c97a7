"""Word-level suffix array over one shard of texts, with batched search for query suffixes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakeward.llm import arrays
from lakeward.llm.arrays import Words


class SuffixMatches(NamedTuple):
    """Search results for each query suffix.

    ``longest`` is the length in words of the longest exact match, and ``rank`` is the rank of a
    shard suffix that starts with it. Suffixes with ranks in ``[low, high)`` start with the
    query's window.
    """

    longest: np.ndarray
    rank: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array that ends each text with a unique sentinel, so matches never span texts."""

    def __init__(self, words: Words, depth: int):
        """Sort the suffixes by at least their first ``depth`` words."""
        encoded = pa.array(words.hashes).dictionary_encode()
        self._vocabulary = encoded.dictionary.to_numpy()
        sentinels = len(self._vocabulary) + np.arange(len(words.offsets) - 1)
        self._tokens = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], sentinels
        )
        self._text_starts = words.offsets + np.arange(len(words.offsets))
        self._suffixes = sort_suffixes(self._tokens, depth)

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset at which each suffix starts."""
        positions = self._suffixes[ranks]
        text_indices = np.searchsorted(self._text_starts, positions, "right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def search(self, queries: Words, window_sizes: np.ndarray) -> SuffixMatches:
        """Match each query suffix by narrowing its rank range word by word until it is empty.

        ``window_sizes`` gives, per suffix, the number of words after which its range is recorded.
        """
        query_tokens = arrays.find_indices(self._vocabulary, queries.hashes)
        query_ends = np.repeat(queries.offsets[1:], np.diff(queries.offsets))
        matches = SuffixMatches(*np.zeros((4, len(query_tokens)), np.int64))
        active = np.flatnonzero(query_tokens >= 0)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self._tokens))
        length = 0
        while len(active):
            token = query_tokens[active + length]
            low = self._first_at_least(token, low, high, length)
            high = self._first_at_least(token + 1, low, high, length)
            length += 1
            matched = low < high
            matches.longest[active[matched]], matches.rank[active[matched]] = (
                length,
                low[matched],
            )
            at_window_end = window_sizes[active] == length
            matches.low[active[at_window_end]], matches.high[active[at_window_end]] = (
                low[at_window_end],
                high[at_window_end],
            )
            can_extend = matched & (active + length < query_ends[active])
            active = active[can_extend]
            low = low[can_extend]
            high = high[can_extend]
        return matches

    def _first_at_least(
        self, token: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int
    ) -> np.ndarray:
        """Run a lower-bound binary search in ranges that share their first ``offset`` words."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_less = self._tokens[self._suffixes[mid] + offset] < token[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low


def sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last token must be unique."""
    suffixes = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int64)
    tied = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while True:
        key_order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[key_order]]
        is_group_start = arrays.run_starts(keys[key_order])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        if prefix_length >= depth or not len(tied):
            return suffixes
        keys = (
            ranks[suffixes[tied]] * len(tokens) + ranks[suffixes[tied] + prefix_length]
        )
        prefix_length *= 2
