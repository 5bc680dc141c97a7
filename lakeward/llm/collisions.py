"""Query-aware locality-sensitive hashing (LSH) with collision counting, for one shard of vectors.

Based on Huang, Feng, Zhang, Fang and Ng, "Query-Aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search" (VLDB 2015). An extra coordinate maps all vectors onto the unit sphere,
reducing maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np

INITIAL_RADIUS = 0.05
# Half-width of the window around the query's projection, as a multiple of the search radius.
REACH = 1.3


@dataclass(frozen=True)
class LshConfig:
    """LSH settings: the number of ``projections`` and the window ``growth`` factor per round.

    A vector as close as the k-th neighbour becomes a candidate for exact scoring with probability
    at least ``confidence``. The probability is higher for closer vectors.
    """

    projections: int = 64
    confidence: float = 0.9
    growth: float = 1.3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.projections < 1 or not 0 < self.confidence < 1 < self.growth:
            raise ValueError(
                "expected projections >= 1, 0 < confidence < 1 and growth > 1"
            )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        n = self.projections
        collision_prob = math.erf(REACH / math.sqrt(2))
        binomial_pmf = (
            math.comb(n, count)
            * collision_prob**count
            * (1 - collision_prob) ** (n - count)
            for count in range(n)
        )
        return sum(
            miss_prob <= 1 - self.confidence for miss_prob in accumulate(binomial_pmf)
        )

    def directions(self, dimensions: int) -> np.ndarray:
        """Sample projection directions from random rotations.

        These give collision counts with lower variance than independent directions do.
        """
        shape = (
            -(-self.projections // dimensions),
            dimensions,
            min(dimensions, self.projections),
        )
        bases = np.linalg.qr(np.random.default_rng(self.seed).standard_normal(shape)).Q
        return np.hstack(bases).T[: self.projections] * math.sqrt(dimensions)


class CollisionIndex:
    """An LSH index of sorted projections and each vector's rank in them.

    A window is a range of ranks. In high dimensions it covers most of its array, so collisions are
    counted with a vectorised bounds check on all ranks instead of by iterating over the window.
    """

    def __init__(self, vectors: np.ndarray, config: LshConfig):
        self._vectors = vectors
        self._growth = config.growth
        self._threshold = config.threshold
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = config.directions(augmented.shape[1])
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        # Shift each projection into a disjoint value range, so one binary search covers them all.
        self._limit = math.sqrt(augmented.shape[1]) + 1
        self._shifts = 2 * self._limit * np.arange(config.projections)
        self._sorted = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._firsts = len(vectors) * np.arange(config.projections)
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._ranks, order, np.arange(len(vectors)), 1)
        self._skipped = 0

    def nearest(
        self, query: np.ndarray, k: int, is_excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and inner products of the approximate top ``k`` non-excluded rows.

        The search stops when ``k`` scored candidates lie within the radius, or all vectors are
        scored. If a radius is too small for that, so is every smaller one. The search therefore
        warm-starts from the last radius that was too small for the previous query, and backtracks
        if needed. Results do not depend on query order.
        """
        norm = np.linalg.norm(query)
        centres = self._directions[:, :-1] @ (query / norm)
        scores = np.empty(len(is_excluded))
        is_scored = is_excluded.copy()

        @cache
        def search(radius: float) -> tuple[np.ndarray, float]:
            """Return the top candidates at this radius and the radius required to confirm them."""
            is_candidate = self._collisions(centres, radius) >= self._threshold
            indices = np.flatnonzero(is_candidate & ~is_excluded)
            unscored = indices[~is_scored[indices]]
            scores[unscored], is_scored[unscored] = (
                self._vectors[unscored] * query
            ).sum(axis=1), True
            if len(indices) < k:
                return indices, 0 if (is_candidate | is_excluded).all() else math.inf
            kth_score = np.partition(scores[indices], -k)[-k]
            required_radius = math.sqrt(
                max(2 - 2 * kth_score / (norm * self._scale), 0)
            )
            return indices[scores[indices] >= kth_score], required_radius

        step = self._skipped
        while step and search(self._radius(step))[1] < self._radius(step):
            step -= 1
        radius, self._skipped = self._radius(step), step
        while (required_radius := search(radius)[1]) > radius:
            self._skipped, step = step, step + 1
            radius = min(self._radius(step), required_radius)
        indices = search(radius)[0]
        indices = indices[np.lexsort((indices, -scores[indices]))[:k]]
        return indices, scores[indices]

    def _radius(self, step: int) -> float:
        return INITIAL_RADIUS * self._growth**step

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the projection windows that contain each vector."""
        low, high = (self._places(centres + sign * REACH * radius) for sign in (-1, 1))
        counts = np.zeros(len(self._vectors), np.min_scalar_type(len(centres)))
        for ranks, start, width in zip(self._ranks, low, high - low):
            # Ranks are unsigned, so those below the window wrap around and fail the comparison.
            counts += (ranks - start < width).view(np.uint8)
        return counts

    def _places(self, values: np.ndarray) -> np.ndarray:
        shifted = values.clip(-self._limit, self._limit) + self._shifts
        return (np.searchsorted(self._sorted, shifted) - self._firsts).astype(
            self._ranks.dtype
        )
