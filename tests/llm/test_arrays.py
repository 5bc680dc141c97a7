import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm import arrays
from lakeward.llm.sharded import (
    CELLS_SCHEMA,
    ShardPartitioner,
    sum_by_key,
    look_up,
    exchange_counts,
)
from tests.llm.corpora import plain_words, spaced_words

TEXTS = st.lists(st.text("aAbé \n.\x00", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_word_hashes_match_iff_words_are_equal(texts, split_on_whitespace):
    separators = arrays.WHITESPACE if split_on_whitespace else arrays.NOT_ALPHANUMERIC
    expected = list(map(spaced_words if split_on_whitespace else plain_words, texts))
    words = arrays.split_words(pa.array(["skipped", *texts])[1:], separators)
    assert list(np.diff(words.offsets)) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 400))
def test_iter_blocks_preserves_rows_and_splits_at_size_limit(batches, block_bytes):
    record_batches = [pa.record_batch({"text": texts}) for texts in batches]
    blocks = [
        block["text"].to_pylist()
        for block in arrays.iter_blocks(record_batches, block_bytes)
    ]
    assert sum(blocks, []) == sum(batches, [])
    assert all(
        sum(len(t.encode()) + arrays.ROW_BYTES for t in b[:-1]) < block_bytes
        for b in blocks
    )


def test_count_exchange_and_lookup_return_global_totals(spark):
    rng = np.random.default_rng(1)
    partitioner = ShardPartitioner(7)
    all_keys = np.append(
        rng.integers(0, 2**64, 300, np.uint64), np.uint64([0, 1, 2**64 - 1])
    )
    keys = [rng.choice(all_keys, size, replace=False) for size in (303, 1, 150)]
    counts = [rng.integers(-(2**40), 2**40, len(block_keys)) for block_keys in keys]
    totals = dict.fromkeys(all_keys, 0)
    for key, count in zip(np.concatenate(keys), np.concatenate(counts)):
        totals[key] += count

    def make_cells_df(*blocks):
        batches = [
            partitioner.cells(block_id, *block) for block_id, block in enumerate(blocks)
        ]
        return spark.createDataFrame(pa.Table.from_batches(batches), CELLS_SCHEMA)

    exchanged = exchange_counts(make_cells_df(*zip(keys, counts))).toArrow()
    owned_keys = []
    for block_id, block_keys in enumerate(keys):
        (packed,) = partitioner.read(
            exchanged.filter(exchanged["block"].to_numpy() == block_id), block_keys, 1
        )
        assert list(packed // 2) == [totals[key] for key in block_keys]
        owned_keys += list(block_keys[packed % 2 == 1])
    assert sorted(owned_keys) == sorted(all_keys)

    query_keys = np.append(all_keys[:20], np.uint64(5))
    sums_df = sum_by_key(make_cells_df(*zip(keys, counts)), 1)
    actual = partitioner.read(
        look_up(make_cells_df([query_keys]), [sums_df, sums_df.limit(0)], 1).toArrow(),
        query_keys,
        2,
    )
    assert actual.tolist() == [
        [totals.get(key, 0) for key in query_keys],
        [0] * len(query_keys),
    ]
