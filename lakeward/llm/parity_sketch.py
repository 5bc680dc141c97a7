"""Shingle sets, parity sketches, and similarity joins over a bounded number of sets.

Each shingle's hash selects a 64-bit segment and flips one bit in it. Shared shingles cancel out,
so the Hamming distance between two sketches is at most the size of the sets' symmetric difference.
By the pigeonhole principle, if two sets differ in d shingles, their sketches differ in at most d
segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from lakeward.llm import arrays

# Multiplier and constant that add segments beyond the pigeonhole minimum, so that a document can
# exclude its most frequent segments from the join.
SPARE_FACTOR, SPARE_SEGMENTS = 1.4, 4
# Key collisions only add candidate pairs, so join keys can be shorter than a full hash.
KEY_BITS = 48


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    for chunk in arrays.iter_chunks(texts):
        yield from _shingle_sets(
            arrays.split_words(chunk, arrays.WHITESPACE), shingle_words
        )


def _shingle_sets(words: arrays.Words, shingle_words: int) -> Iterator[np.ndarray]:
    starts = words.offsets[:-1]
    word_counts = np.diff(words.offsets)
    shingles = np.zeros_like(words.hashes)
    for offset in range(shingle_words):
        short_text_starts = starts[(0 < word_counts) & (word_counts <= offset)]
        short_text_hashes = shingles[short_text_starts]
        shingles = arrays.extend_hashes(shingles, np.roll(words.hashes, -offset))
        shingles[short_text_starts] = short_text_hashes
    for start, count in zip(
        starts, np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    ):
        sorted_hashes = np.sort(shingles[start : start + count])
        yield sorted_hashes[arrays.run_starts(sorted_hashes)]


def digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def sketch(shingles: np.ndarray, n_segments: int) -> np.ndarray:
    return _xor_by_segment(shingles, 1 << (shingles & 63), n_segments)


def _xor_by_segment(
    shingles: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    parities = np.zeros(n_segments, np.uint64)
    np.bitwise_xor.at(
        parities, ((shingles >> 32) * n_segments >> 32).view(np.int64), values
    )
    return parities


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, as the exact ratio ``shared / total``, and the bounds it implies.

    Band b covers set sizes in ``(2 ** (b - 1), 2 ** b]``. A pair is compared in the band of its
    smaller set.
    """

    shared: int
    total: int

    @classmethod
    def of(cls, threshold: float) -> JaccardThreshold:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def slack(self, size: int) -> int:
        """Return the maximum number of shingles by which a set can differ from any match."""
        return size * (self.total - self.shared) // self.shared

    def most_differences(self, combined_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the threshold."""
        return combined_size * (self.total - self.shared) // (self.total + self.shared)

    def bands(self, size: int) -> range:
        """Return the bands in which a set can find a match, ending with its own band."""
        min_match_size = -(-size * self.shared // self.total)
        return range(
            (min_match_size - 1).bit_length(),
            (size - 1).bit_length() + 1 if size else 0,
        )

    def segments(self, band: int) -> int:
        return math.ceil(SPARE_FACTOR * self.slack(1 << band)) + SPARE_SEGMENTS

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one join key per segment of a set's sketch in the given band.

        Segments have few bits set and would often collide in a large corpus, so each key also
        includes the XOR of the segment's full shingle hashes, which cancels out in the same way.
        """
        n_segments = self.segments(band)
        segment_ids = np.arange(n_segments, dtype=np.uint64) + (band << 48)
        checksums = _xor_by_segment(shingles, shingles, n_segments)
        return arrays.extend_hashes(
            sketch(shingles, n_segments), checksums ^ segment_ids
        ) >> (64 - KEY_BITS)

    def probes(
        self, size: int, band: int, keys: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Select a set's join keys by prefix filtering, given how many sets have each key.

        With all keys ordered by ascending frequency, two sets that differ in d segments share one
        of their first d + 1 keys. Keys unique to this set count towards that prefix but are
        dropped because they cannot match.
        """
        prefix_length = self.slack(min(size, 1 << band)) + 1
        n_unique = np.count_nonzero(counts == 1)
        return (
            keys[np.lexsort((keys, counts))[n_unique:prefix_length]]
            if n_unique < prefix_length
            else keys[:0]
        )


class Tile:
    """A similarity join over a bounded number of sets, matching probe sets against indexed sets.

    Pairs that share a key are candidates. Sketch comparison filters out most of them, and the rest
    are verified against the full sets.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        keys: Sequence[np.ndarray],
        probe_ids: np.ndarray,
        indexed_ids: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._sets = sets
        self._keys = keys
        self._similarity = threshold
        self._probing = probe_ids if len(indexed_ids) else probe_ids[:0]
        self._sizes = np.array([len(shingles) for shingles in sets])
        n_segments = threshold.segments(int(self._sizes.mean()).bit_length())
        self._sketches = np.array([sketch(shingles, n_segments) for shingles in sets])
        indexed_keys = np.concatenate([keys[0][:0], *(keys[i] for i in indexed_ids)])
        sort_order = np.argsort(indexed_keys)
        self._held = indexed_keys[sort_order]
        self._holders = np.repeat(indexed_ids, [len(keys[i]) for i in indexed_ids])[
            sort_order
        ]

    def spanning_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges, treating sets with equal ``labels`` as already connected."""
        labels = labels.copy()
        for probe in self._probing:
            for candidate, max_diff in zip(
                *self._candidates(probe, labels != labels[probe])
            ):
                if labels[candidate] == labels[probe]:
                    continue
                if (
                    len(
                        np.setxor1d(
                            self._sets[probe], self._sets[candidate], assume_unique=True
                        )
                    )
                    <= max_diff
                ):
                    labels[labels == labels[probe]] = labels[candidate]
                    yield probe, candidate

    def link_counts(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each set, the sum of the ``weights`` of the sets it matches."""
        counts = np.zeros_like(weights)
        unvisited = np.ones(len(weights), bool)
        for probe in self._probing:
            unvisited[probe] = False
            candidates, max_diffs = self._candidates(probe, unvisited)
            if not len(candidates):
                continue
            candidate_shingles = np.concatenate([self._sets[i] for i in candidates])
            sizes = self._sizes[candidates]
            is_shared = arrays.find_indices(self._sets[probe], candidate_shingles) >= 0
            intersection_sizes = arrays.sums(
                is_shared, arrays.lengths_to_offsets(sizes)
            )
            matches = candidates[
                sizes + self._sizes[probe] - 2 * intersection_sizes <= max_diffs
            ]
            counts[probe] += weights[matches].sum()
            counts[matches] += weights[probe]
        return counts

    def _candidates(
        self, probe: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``eligible`` sets that may match ``probe`` and each one's allowed difference."""
        starts = np.searchsorted(self._held, self._keys[probe], "left")
        ends = np.searchsorted(self._held, self._keys[probe], "right")
        shares_key = np.zeros(len(eligible), bool)
        shares_key[self._holders[arrays.concat_ranges(starts, ends - starts)]] = True
        candidates = np.flatnonzero(shares_key & eligible)
        max_diffs = self._similarity.most_differences(
            self._sizes[candidates] + self._sizes[probe]
        )
        is_close = (
            np.bitwise_count(self._sketches[candidates] ^ self._sketches[probe]).sum(
                axis=1
            )
            <= max_diffs
        )
        return candidates[is_close], max_diffs[is_close]
