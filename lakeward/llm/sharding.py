"""Partition documents into shards of nearly equal byte size, clustered by metadata.

Shards are the leaves of a k-d tree. Each node is identified by ``shard``, the index of its first
leaf, and ``leaves`` is its leaf count. All steps use built-in SQL functions on narrow rows, and
the text column is read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeward.functions.sql import identifier
from lakeward.llm.corpus import Steps, persist_result
from lakeward.operators.frames import with_columns
from lakeward.operators.skew import broadcast_if_small

# Break ties on an axis by content hash, so that even a heavily skewed value can be split
# while identical texts stay adjacent.
_SORT_COLUMNS = ("coordinate", "text_crc32", "doc_id", "serial")
_ORDER_BY = ", ".join(_SORT_COLUMNS)


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign documents to shards of about ``target_bytes``, or to a fixed number of ``shards``.

    Each node is split at the exact byte-weighted median of whichever of ``dimensions`` has the
    widest range relative to the whole table. With an odd number of leaves, the split point shifts
    proportionally. No shard's size differs from the mean by more than the largest document's size.

    Numeric columns keep their order. Other columns are ordered by hash, which co-locates equal
    values. Null and non-finite values sort first and do not count towards the range.

    Returns one row per input row, including duplicates, with ``doc_id``, ``size`` (the text's
    UTF-8 byte length plus one), ``text_crc32``, ``shard`` and ``slot`` (the zero-based position
    in the shard). Null text is treated as empty. Some shards may be empty if the documents are
    few or very large.
    """
    if (target_bytes is None) == (shards is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("name at least one dimension")
    coordinates = ", ".join(_coordinate(documents, name) for name in dimensions)
    points = documents.selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(CAST(nvl(text, '') AS BINARY)) AS text_crc32",
        f"array({coordinates}) AS point",
        "monotonically_increasing_id() AS serial",
    )
    with Steps(documents.sparkSession) as scratch:
        extent_exprs = {
            f"axis_{axis}": _extent(axis) for axis in range(len(dimensions))
        }
        root = scratch.save(points, bytes="nvl(sum(size), 1)", **extent_exprs)
        global_extents = [root.figures[name] for name in extent_exprs]
        n_leaves = shards or -(-root.figures["bytes"] // target_bytes)
        nodes = with_columns(
            root.rows, shard="0", leaves=str(n_leaves), coordinate="0D"
        )
        for _ in range((n_leaves - 1).bit_length()):
            nodes = _split_nodes(
                _project_on_widest_axis(nodes, global_extents, scratch), scratch
            )
        return persist_result(_assign_slots(nodes, scratch)).rows


def _coordinate(documents: DataFrame, name: str) -> str:
    column = identifier(name)
    if isinstance(documents.schema[name].dataType, NumericType):
        as_double = f"CAST({column} AS DOUBLE)"
        return f"IF(abs({as_double}) < double('Infinity'), {as_double}, NULL)"
    return f"IF({column} IS NULL, NULL, CAST(xxhash64({column}) AS DOUBLE))"


def _extent(axis: int) -> str:
    return f"nvl(max(point[{axis}]) / 2 - min(point[{axis}]) / 2, 0D)"


def _project_on_widest_axis(
    nodes: DataFrame, global_extents: Sequence[float], scratch: Steps
) -> DataFrame:
    """Set each row's ``coordinate`` from its node's widest axis, using the first axis on ties."""
    ratio_exprs = (
        f"{_extent(axis)} / {extent or 1.0}D"
        for axis, extent in enumerate(global_extents)
    )
    relative_extents = nodes.groupBy("shard").agg(
        F.expr(f"array({', '.join(ratio_exprs)}) AS shares")
    )
    widest_axis_expr = "CAST(array_position(shares, array_max(shares)) AS INT) AS axis"
    axes = scratch.save(relative_extents.selectExpr("shard", widest_axis_expr))
    projected = with_columns(
        nodes.join(broadcast_if_small(axes), "shard"), coordinate="point[axis - 1]"
    )
    return projected.drop("axis")


def _range_partition(
    nodes: DataFrame, weight_expr: str, scratch: Steps
) -> tuple[DataFrame, DataFrame]:
    """Range-partition each node's rows, returning the rows and per-partition weights.

    ``run`` is the partition id, and ``before`` is the total weight of the node's earlier partitions.
    """
    partitioned = nodes.repartitionByRange("shard", *_SORT_COLUMNS).withColumn(
        "run", F.spark_partition_id()
    )
    df = scratch.save(partitioned).rows
    partition_weights = df.groupBy("shard", "leaves", "run").agg(
        F.expr(f"sum({weight_expr}) AS weight")
    )
    return df, with_columns(
        partition_weights,
        before="sum(weight) OVER (PARTITION BY shard ORDER BY run) - weight",
        total="sum(weight) OVER (PARTITION BY shard)",
    )


def _split_nodes(nodes: DataFrame, scratch: Steps) -> DataFrame:
    """Split each non-leaf node in two, sorting only the partition that contains its median."""
    df, partition_weights = _range_partition(nodes, "size", scratch)
    split_offsets = with_columns(
        partition_weights.filter("leaves > 1"),
        middle="total / leaves * (leaves DIV 2) - before",
    )
    median_partitions = split_offsets.filter("middle >= 0 AND middle < weight").select(
        "shard", "run", "middle"
    )
    candidates = with_columns(
        df.join(broadcast_if_small(scratch.save(median_partitions)), ["shard", "run"]),
        beyond=f"sum(size) OVER (PARTITION BY shard ORDER BY {_ORDER_BY}) - middle",
    )
    medians = candidates.filter("beyond > 0 AND beyond <= size").selectExpr(
        "shard",
        f"struct({_ORDER_BY}) AS median",
        "2 * beyond > size AS median_is_upper",
    )
    flagged = with_columns(
        df.join(broadcast_if_small(scratch.save(medians)), "shard", "left"),
        is_upper=f"IF(struct({_ORDER_BY}) = median, median_is_upper, struct({_ORDER_BY}) > median)",
    )
    return with_columns(
        flagged,
        shard="CAST(IF(is_upper, shard + leaves DIV 2, shard) AS INT)",
        leaves="IF(is_upper, leaves - leaves DIV 2, greatest(leaves DIV 2, 1))",
    ).select(nodes.columns)


def _assign_slots(leaves: DataFrame, scratch: Steps) -> DataFrame:
    df, partition_counts = _range_partition(leaves, "1", scratch)
    slot_expr = f"before + row_number() OVER (PARTITION BY shard, run ORDER BY {_ORDER_BY}) - 1 AS slot"
    with_offsets = df.join(
        partition_counts.select("shard", "run", "before"), ["shard", "run"]
    )
    return with_offsets.selectExpr("doc_id", "size", "text_crc32", "shard", slot_expr)
