import math

import numpy as np
import pytest

from lakeward.llm.collisions import CollisionIndex, LshConfig
from lakeward.llm.neighbours import nearest_neighbours
from tests.helpers import collect_rows


def search(spark, rows, k, query_filter="vec_id % 20 = 0", **options):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    df = df.selectExpr("*", "0 AS score", "0 AS shard", "0 AS rank")
    neighbours_df = nearest_neighbours(df, df.filter(query_filter), k, **options)
    return collect_rows(neighbours_df.orderBy("query_id", "rank"))


def recall(results, vectors, k):
    """Return recall@k against brute-force search, asserting that scores are exact and sorted."""
    hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -math.inf
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [row[3] for row in neighbours] == pytest.approx(
            sorted(scores[[r[2] for r in neighbours]])[::-1]
        )
        hits += len(
            {row[2] for row in neighbours} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(
    "kind", ["sphere", "uneven norms", "clusters", "a third equal"]
)
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven norms":
        vectors *= rng.lognormal(0, 1, (1500, 1))
    elif kind == "clusters":
        vectors = vectors[rng.integers(0, 12, 1500)] + 0.05 * vectors
    elif kind == "a third equal":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    results = search(spark, list(enumerate(vectors.tolist())), 10, shard_vectors=800)
    assert recall(results, vectors, 10) >= 0.95


def test_prunes_most_vectors_before_exact_scoring():
    class AccessCountingArray(np.ndarray):
        def __getitem__(self, indices):
            access_counts.append(len(indices))
            return np.asarray(self)[indices]

    access_counts = []
    vectors = np.random.default_rng(2).standard_normal((20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, LshConfig())
    index._vectors = vectors.view(AccessCountingArray)
    for query_id in range(20):
        index.nearest(vectors[query_id], 10, np.arange(len(vectors)) == query_id)
    assert 0 < sum(access_counts) / 20 < 0.1 * len(vectors)


def test_skips_small_radii_without_changing_results(monkeypatch):
    vectors = np.random.default_rng(3).standard_normal((2000, 32))
    vectors[:300] = vectors[0] + 0.01 * vectors[:300]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def find_neighbours(index, query_id):
        top_k = index.nearest(
            vectors[query_id], 10, np.arange(len(vectors)) == query_id
        )
        return [column.tolist() for column in top_k]

    index = CollisionIndex(vectors, LshConfig())
    bound_lookups = []
    for query_id in (900, 1, 901, 902, 2, 3, 903):
        assert find_neighbours(index, query_id) == find_neighbours(
            CollisionIndex(vectors, LshConfig()), query_id
        )
    original_places = index._places
    monkeypatch.setattr(
        index,
        "_places",
        lambda values: bound_lookups.append(values) or original_places(values),
    )
    for query_id in range(1000, 1050):
        find_neighbours(index, query_id)
    assert 0 < len(bound_lookups) / 2 / 50 < 4


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (0, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (3, [2.0]),
        (3, [2.0]),
        (5, [-1.0, 0.0, 4.0]),
    ]
    rows += [(None, [9.0, 9.0])]
    assert search(spark, rows, 20) == [(0, 1, 3, 2.0), (0, 2, 7, 2.0), (0, 3, 5, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []
