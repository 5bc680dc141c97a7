import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from lakeward.llm.corpus import Steps
from lakeward.llm.sharding import assign_shards
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, with_edge_case_rows


def axis_range(rows, axis):
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def reference_kd_tree(rows, first_shard, num_shards, global_ranges):
    """Return ``(doc_id, shard)`` for ``(doc_id, text, x, y)`` rows by sorting at each tree node."""
    if num_shards == 1:
        return [(row[0], first_shard) for row in rows]
    axis = max(
        global_ranges, key=lambda axis: axis_range(rows, axis) / global_ranges[axis]
    )
    rows = sorted(
        rows, key=lambda row: (row[axis], zlib.crc32(row[1].encode()), row[0])
    )
    offsets = [0, *accumulate(len(row[1]) + 1 for row in rows)]
    num_left = num_shards // 2
    target_offset = offsets[-1] / num_shards * num_left
    split_index = min(
        range(len(offsets)), key=lambda i: (abs(offsets[i] - target_offset), -i)
    )
    left = reference_kd_tree(rows[:split_index], first_shard, num_left, global_ranges)
    return left + reference_kd_tree(
        rows[split_index:], first_shard + num_left, num_shards - num_left, global_ranges
    )


def shard_sizes(assignments):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in rows) for rows in shards.values()]


def test_matches_reference_kd_tree_without_python_udfs(spark, setting, monkeypatch):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plans, original_save = [], Steps.save

    def spy_save(scratch, df, **metrics):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_save(scratch, df, **metrics)

    monkeypatch.setattr(Steps, "save", spy_save)
    rng = random.Random(3)
    rows = [
        (n, "x" * rng.randrange(200), rng.randrange(9), rng.gauss(0, 1e6))
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, size int, shard double")
    total_bytes = sum(len(row[1]) + 1 for row in rows)
    assignments = assign_shards(
        df, ["size", "shard"], target_bytes=total_bytes // 5 + 1
    ).collect()
    global_ranges = {axis: axis_range(rows, axis) for axis in (2, 3)}
    assert_same_rows(
        [(row.doc_id, row.shard) for row in assignments],
        reference_kd_tree(rows, 0, 5, global_ranges),
    )
    assert all(abs(size - total_bytes / 5) <= 200 for size in shard_sizes(assignments))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_splits_duplicate_rows_evenly(spark):
    assignments_df = assign_shards(
        make_documents_df(spark, [(7, "same")] * 40), ["lang", "source"], shards=4
    )
    assert shard_sizes(assignments_df.collect()) == [50] * 4


@pytest.mark.parametrize("rows", [[], with_edge_case_rows(["é"])], ids=["empty", "odd"])
def test_assigns_every_row_to_a_shard(spark, rows):
    df = make_documents_df(spark, rows).selectExpr(
        "*", "IF(doc_id < 3, double('NaN'), doc_id) AS x"
    )
    assignments = assign_shards(df, ["x", "source"], shards=3).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [r[:3] for r in assignments],
        [(i, len(b) + 1, zlib.crc32(b)) for i, b in encoded],
    )
    assert sum(shard_sizes(assignments)) == sum(len(data) + 1 for _, data in encoded)
    assert {row.shard for row in assignments} <= {0, 1, 2}


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_of_shards_or_target_bytes(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, []), ["lang"], **options)
