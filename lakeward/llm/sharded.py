"""Sharded aggregation and lookup by key, for text blocks with around a million keys each.

One row per n-gram would shuffle many times the size of the corpus. Instead, each block
deduplicates its keys and packs those of the same shard into a single row, called a *cell*. Spark
groups the cells by shard and the responses, which omit the keys, by block. Even a hot key reaches
its shard only once per block. Cell encoding and decoding are vectorised, so performance holds up
with so many shards that each cell has a single key, which is equivalent to a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    find_indices,
    run_starts,
)

CELLS_SCHEMA = "block bigint, shard bigint, keys binary, figures binary"
RESPONSES_SCHEMA = "block bigint, shard bigint, figures binary"
KEYS_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions unsigned 64-bit keys into ``count`` shards."""

    count: int

    @classmethod
    def holding(cls, keys: int | None) -> ShardPartitioner:
        return cls((keys or 0) // KEYS_PER_SHARD + 1)

    def cells(
        self, block: int, keys: np.ndarray, *figures: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a block's distinct ``keys`` into cells, with one integer per ``figures`` array."""
        order, shards = self._arranged(keys)
        shard_starts = np.flatnonzero(run_starts(shards))
        values = np.array(figures, np.int64).reshape(len(figures), len(keys)).T[order]
        return _build_cells(
            block,
            shards[shard_starts],
            np.append(shard_starts, len(keys)),
            keys[order],
            values,
        )

    def read(self, responses: pa.Table, keys: np.ndarray, n_values: int) -> np.ndarray:
        """Decode the responses for a block's ``keys`` into an ``(n_values, len(keys))`` array."""
        values = np.empty((n_values, len(keys)), np.int64)
        values[:, self._arranged(keys)[0]] = _decode_values(
            responses.sort_by("shard"), n_values
        ).T
        return values

    def _arranged(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key_order = np.argsort(keys)
        shards = (mix64(keys[key_order]) % self.count).astype(
            np.min_scalar_type(self.count)
        )
        shard_order = np.argsort(shards, kind="stable")
        return key_order[shard_order], shards[shard_order]


def sum_by_key(cells: DataFrame, n_values: int) -> DataFrame:
    """Sum values by key, producing a table for ``look_up`` with one cell per shard."""

    def sum_shard(shard: pa.Table) -> pa.Table:
        keys = _keys(shard)[0]
        order = np.argsort(keys)
        group_starts = np.flatnonzero(run_starts(keys[order]))
        totals = np.add.reduceat(_decode_values(shard, n_values)[order], group_starts)
        shard_id = shard["shard"].to_numpy()[:1]
        offsets = lengths_to_offsets([len(group_starts)])
        return pa.table(
            _build_cells(0, shard_id, offsets, keys[order[group_starts]], totals)
        )

    return cells.groupBy("shard").applyInArrow(sum_shard, CELLS_SCHEMA)


def exchange_counts(cells: DataFrame) -> DataFrame:
    """Sum each key's counts and return the total to every block that contains the key.

    The response is encoded as ``2 * total``, with the low bit set for exactly one block per key.
    """

    def aggregate_counts(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("block")
        keys, offsets = _keys(shard)
        order = np.argsort(keys)
        is_group_start = run_starts(keys[order])
        group_starts = np.flatnonzero(is_group_start)
        totals = np.add.reduceat(_decode_values(shard, 1)[order], group_starts)
        values = np.empty((len(keys), 1), np.int64)
        values[order] = 2 * totals[np.cumsum(is_group_start) - 1]
        values[np.minimum.reduceat(order, group_starts)] += 1
        return _build_responses(shard, offsets, values)

    return cells.groupBy("shard").applyInArrow(aggregate_counts, RESPONSES_SCHEMA)


def look_up(cells: DataFrame, tables: Sequence[DataFrame], n_values: int) -> DataFrame:
    """Return ``n_values`` values per key from each table in order, with zeros for missing keys."""
    n_tables = len(tables)

    def look_up_shard(shard: pa.Table) -> pa.Table:
        origins = shard["origin"].to_numpy()
        requests = shard.filter(origins < 0)
        keys, offsets = _keys(requests)
        results = []
        for table in (shard.filter(origins == origin) for origin in range(n_tables)):
            values = np.vstack(
                [_decode_values(table, n_values), np.zeros(n_values, np.int64)]
            )
            results.append(values[find_indices(_keys(table)[0], keys)])
        return _build_responses(requests, offsets, np.hstack(results))

    combined = cells.withColumn("origin", F.lit(-1))
    for origin, table in enumerate(tables):
        combined = combined.unionByName(table.withColumn("origin", F.lit(origin)))
    return combined.groupBy("shard").applyInArrow(look_up_shard, RESPONSES_SCHEMA)


def _build_cells(
    block: int,
    shards: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    figures: np.ndarray,
) -> pa.RecordBatch:
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return pa.record_batch(
        {
            "block": np.full(len(shards), block, np.int64),
            "shard": shards.astype(np.int64),
            "keys": _encode_varints(deltas, offsets),
            "figures": _encode_values(figures, offsets),
        }
    )


def _build_responses(
    cells: pa.Table, offsets: np.ndarray, figures: np.ndarray
) -> pa.Table:
    encoded = _encode_values(figures, offsets)
    return cells.select(["block", "shard"]).append_column("figures", encoded)


def _keys(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = _decode_varints(cells["keys"])
    prefix_sums = np.cumsum(deltas)
    cell_bases = (prefix_sums - deltas)[offsets[:-1]]
    return prefix_sums - np.repeat(cell_bases, np.diff(offsets)), offsets


def _encode_values(figures: np.ndarray, offsets: np.ndarray) -> pa.Array:
    signed = figures.ravel()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    return _encode_varints(zigzag, offsets * figures.shape[1])


def _decode_values(cells: pa.Table, n_values: int) -> np.ndarray:
    zigzag = _decode_varints(cells["figures"])[0]
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).reshape(-1, n_values)


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of unsigned integers as one binary value of varints (7 bits per byte)."""
    max_bytes = max(1, -(-int(numbers.max(initial=0)).bit_length() // 7))
    varint_bytes = np.empty((len(numbers), max_bytes), np.uint8)
    is_used = np.ones(varint_bytes.shape, bool)
    for byte_index in range(max_bytes):
        varint_bytes[:, byte_index] = numbers.astype(np.uint8) | (
            (numbers > 127).view(np.uint8) << 7
        )
        numbers = numbers >> 7
    is_used[:, 1:] = varint_bytes[:, :-1] > 127
    data = varint_bytes[is_used]
    return to_binary_array(data, np.append(0, np.flatnonzero(data < 128) + 1)[offsets])


def _decode_varints(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = to_bytes_and_offsets(values)
    varint_bytes = np.frombuffer(data, np.uint8)
    end_positions = np.flatnonzero(varint_bytes < 128)
    numbers = varint_bytes[end_positions].astype(np.uint64)
    active = np.arange(len(end_positions))
    positions = end_positions - 1
    while (has_more := varint_bytes[positions] > 127).any():
        active = active[has_more]
        positions = positions[has_more]
        numbers[active] = (numbers[active] << 7) | (varint_bytes[positions] & 127)
        positions -= 1
    return numbers, np.searchsorted(end_positions, byte_offsets)
