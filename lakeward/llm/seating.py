"""Chinese restaurant process for one text block: n-grams, table counts and probabilities.

Each context is a restaurant, and each n-gram is a dish in the restaurant of its prefix. Each
table contributes one customer to the *parent* dish, the n-gram without its first word.
Probabilities depend on the seating only through each dish's table count, so that count is sampled
directly (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lakeward.llm.arrays import extend_hashes, mix64

# Above this many customers, a dish's table count is sampled from a normal approximation.
MAX_EXACT_CUSTOMERS = 48
NEWTON_STEPS = 6


class Ngrams(NamedTuple):
    """Distinct n-grams sorted by length, empty n-gram first. Length k ends at ``ends[k]``."""

    keys: np.ndarray
    contexts: np.ndarray
    parents: np.ndarray
    ends: np.ndarray

    @property
    def levels(self) -> list[slice]:
        return [slice(start, stop) for start, stop in pairwise(self.ends)]

    @property
    def restaurants(self) -> int:
        """The number of leading n-grams that are short enough to be contexts and parents."""
        return self.ends[-2]

    def supporting(self, selected: np.ndarray) -> tuple[Ngrams, np.ndarray]:
        """Return the ``selected`` n-grams with all contexts and parents, and that subset's mask."""
        required = selected.copy()
        required[0] = True
        for level in reversed(self.levels):
            required[self.contexts[level][required[level]]] = True
            required[self.parents[level][required[level]]] = True
        new_indices = np.cumsum(required) - 1
        contexts = new_indices[self.contexts[required]]
        parents = new_indices[self.parents[required]]
        return (
            Ngrams(
                self.keys[required], contexts, parents, new_indices[self.ends - 1] + 1
            ),
            required,
        )


def find_ngrams(
    vocab: np.ndarray, token_ids: np.ndarray, order: int
) -> tuple[Ngrams, list[np.ndarray]]:
    """Extract the distinct n-grams of the token stream ``vocab[token_ids]``.

    Also returns, for each length, the index of the n-gram that ends at each position.
    """
    keys = np.append(np.uint64(0), vocab)
    contexts = parents = np.zeros(len(keys), np.int64)
    ends = [1, len(keys)]
    ids_by_length = [token_ids + 1]
    for _ in range(1, order):
        lower_order_ids = ids_by_length[-1]
        pairs, inverse = np.unique(
            np.roll(lower_order_ids, 1) * len(vocab) + token_ids, return_inverse=True
        )
        context, last_token = np.divmod(pairs, len(vocab))
        parent = np.empty_like(context)
        parent[inverse] = lower_order_ids
        ids_by_length.append(inverse + len(keys))
        keys = np.append(keys, extend_hashes(keys[context], vocab[last_token]))
        contexts = np.append(contexts, context)
        parents = np.append(parents, parent)
        ends.append(len(keys))
    return Ngrams(keys, contexts, parents, np.array(ends)), ids_by_length


class Seating(NamedTuple):
    customers: np.ndarray
    tables: np.ndarray


class CountDeltas(NamedTuple):
    """Raw counts minus seating totals, for the lower-order n-grams.

    With one table per customer, an n-gram's ``customers`` as a dish, and its ``guests`` (total
    customers) and ``tables`` as a restaurant, all equal its raw count. Only shared tables produce
    a delta, so singleton n-grams, which are the majority, are skipped during sampling.
    """

    customers: np.ndarray
    guests: np.ndarray
    tables: np.ndarray

    @classmethod
    def of(
        cls, seating: Seating, ngrams: Ngrams, counts: np.ndarray, dishes: np.ndarray
    ) -> CountDeltas:
        """Compute the deltas contributed by the given ``dishes``."""

        def sum_deltas(
            target_ids: np.ndarray, seating_counts: np.ndarray
        ) -> np.ndarray:
            return np.bincount(
                target_ids[dishes],
                (counts - seating_counts)[dishes],
                ngrams.restaurants,
            )

        return cls(
            sum_deltas(ngrams.parents, seating.tables),
            sum_deltas(ngrams.contexts, seating.customers),
            sum_deltas(ngrams.contexts, seating.tables),
        )


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor prior with a discount per n-gram order, a strength and a uniform base."""

    discounts: tuple[float, ...]
    strength: float
    base: float
    seed: int

    def seat(
        self, ngrams: Ngrams, counts: np.ndarray, prev_deltas: CountDeltas, sweep: int
    ) -> Seating:
        """Run one Gibbs sweep, sampling each dish's table count given the previous sweep's totals.

        Randomness comes from a hash of the n-gram, so every block containing a dish draws the
        same sample for it.
        """
        customers = counts.copy()
        customers[: ngrams.restaurants] -= prev_deltas.customers
        seating = Seating(customers, np.minimum(customers, 1))
        salt = extend_hashes(np.array([self.seed], np.uint64), np.uint64(sweep + 1))
        probs = np.full(len(counts), self.base)
        for level, discount in zip(ngrams.levels, self.discounts):
            non_singletons = level.start + np.flatnonzero(customers[level] > 1)
            new_table_weight = self._pull(
                ngrams, counts, prev_deltas, probs, non_singletons, discount
            )
            random_bits = mix64(ngrams.keys[non_singletons] ^ salt)
            seating.tables[non_singletons] = sample_table_counts(
                customers[non_singletons], new_table_weight, discount, random_bits
            )
            if level.stop <= ngrams.restaurants:
                self._fill(ngrams, counts, seating, prev_deltas, probs, level, discount)
        return seating

    def predict(
        self, ngrams: Ngrams, counts: np.ndarray, seating: Seating, deltas: CountDeltas
    ) -> np.ndarray:
        """Return P(last word | context) for each n-gram, given a seating and its count deltas."""
        probs = np.full(len(counts), self.base)
        for level, discount in zip(ngrams.levels, self.discounts):
            self._fill(ngrams, counts, seating, deltas, probs, level, discount)
        return probs

    def _pull(self, ngrams, counts, deltas, probs, dishes, discount) -> np.ndarray:
        """Return the unnormalised probability of opening a new table for each of ``dishes``."""
        tables = counts[: ngrams.restaurants] - deltas.tables
        backoff_weight = self.strength + discount * tables
        return backoff_weight[ngrams.contexts[dishes]] * probs[ngrams.parents[dishes]]

    def _fill(self, ngrams, counts, seating, deltas, probs, level, discount) -> None:
        context_totals = counts[: ngrams.restaurants] - deltas.guests
        discounted_counts = seating.customers[level] - discount * seating.tables[level]
        new_table_weight = self._pull(ngrams, counts, deltas, probs, level, discount)
        probs[level] = (discounted_counts + new_table_weight) / (
            self.strength + context_totals
        )[ngrams.contexts[level]]


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    random_bits: np.ndarray,
) -> np.ndarray:
    """Sample each dish's table count, reseating all of its customers in one step.

    The probability that c customers occupy t tables is proportional to ``new_table_weight ** t``
    times the generalised Stirling number S(c, t), which sums over seating arrangements. The cost
    per dish is bounded regardless of its customer count.
    """
    tables = np.ones_like(customers)
    capped_sizes = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    size_order = np.argsort(capped_sizes, kind="stable")
    starts = np.searchsorted(
        capped_sizes[size_order], np.arange(MAX_EXACT_CUSTOMERS + 2)
    )
    stirling = np.ones(1)
    for size in range(2, MAX_EXACT_CUSTOMERS + 1):
        existing_table_term = stirling * (size - 1 - discount * np.arange(1, size))
        stirling = np.append(existing_table_term, 0) + np.append(0, stirling)
        dishes = size_order[starts[size] : starts[size + 1]]
        log_weights = np.log(stirling)[:, None] + np.outer(
            np.arange(size), np.log(new_table_weight[dishes])
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (
            cum_weights < cum_weights[-1] * (random_bits[dishes] / 2.0**64)
        ).sum(axis=0)
    dishes = size_order[starts[-1] :]
    tables[dishes] = _sample_normal_approximation(
        customers[dishes], new_table_weight[dishes], discount, random_bits[dishes]
    )
    return tables


def _sample_normal_approximation(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    random_bits: np.ndarray,
) -> np.ndarray:
    """Sample from the normal limit at the generating function's saddle point z = 1 - exp(-y)."""
    target = np.log(customers / new_table_weight)
    one_minus_discount = 1 - discount
    y = np.logaddexp(0, target)
    for _ in range(NEWTON_STEPS):
        z = -np.expm1(-y)
        y -= (np.log(z) + one_minus_discount * y - target) / (1 / z - discount)
    z = -np.expm1(-y)
    mean = -new_table_weight * np.expm1(-discount * y) / discount
    variance = np.maximum(mean - customers * (1 - z) / (1 - discount * z), 0)
    radius = np.sqrt(-2 * np.log(((random_bits >> 32) + 1) / 2.0**32))
    normal = radius * np.cos(2 * np.pi * (random_bits & 0xFFFFFFFF) / 2.0**32)
    extra_tables = mean * (customers - 1) / customers + np.sqrt(variance) * normal
    return np.clip(1 + np.rint(extra_tables).astype(np.int64), 1, customers)
