"""Approximate nearest neighbour search by inner product.

Vectors are partitioned into shards and queries into blocks. Each task indexes one shard and
searches it for one block of queries. Both are hash-partitioned by ID, so duplicate vectors do not
cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.collisions import CollisionIndex, LshConfig
from lakeward.operators.frames import cores, with_columns

SHARD_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 14


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh_config: LshConfig = LshConfig(),
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The output has ``query_id``, ``rank``
    (one-based), ``vec_id`` and ``score``. The score is the exact inner product in double precision,
    with ties broken by the smaller ID. A query never matches its own ID, and returns all other
    vectors if there are fewer than ``k``.

    Rows are dropped if the ID is null or the vector is null, all zeros, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by ID, keeping the
    lexicographically largest embedding.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index_df = _clean_vectors(vectors)
    query_df = _clean_vectors(queries)
    n_shards = vectors.count() // shard_vectors + 1
    n_blocks = max(queries.count() // BLOCK_QUERIES + 1, -(-cores(vectors) // n_shards))
    replicate = "explode(sequence(0, {} - 1))".format
    bucket = "pmod(hash(vec_id), {})".format
    bucketed_df = with_columns(
        index_df, shard=bucket(n_shards), block=replicate(n_blocks), is_query="false"
    ).unionByName(
        with_columns(
            query_df, shard=replicate(n_shards), block=bucket(n_blocks), is_query="true"
        )
    )
    tiles_df = with_columns(
        bucketed_df, tile=f"shard * {n_blocks} + block"
    ).repartitionById(n_shards * n_blocks, "tile")
    candidates_df = tiles_df.groupBy("tile").applyInArrow(
        lambda tile: _search_tile(tile, k, lsh_config),
        "query_id bigint, vec_id bigint, score double",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    id_col = F.col("vec_id").cast("long").alias("vec_id")
    return valid_df.groupBy(id_col).agg(F.expr("max(embedding) AS embedding"))


def _search_tile(tile: pa.Table, k: int, lsh_config: LshConfig) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    embeddings = tile["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )

    results = [(ids[:0], ids[:0], np.zeros(0))]
    candidate_ids = ids[~is_query]
    if len(candidate_ids):
        index = CollisionIndex(matrix[~is_query], lsh_config)
        for query_id, query in zip(ids[is_query], matrix[is_query]):
            indices, scores = index.nearest(query, k, candidate_ids == query_id)
            results.append(
                (np.full(len(indices), query_id), candidate_ids[indices], scores)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
