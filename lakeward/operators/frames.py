"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The minimum size of the input splits that Spark divides files into.
MIN_SPLIT_BYTES = 4 << 20


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def expand_struct(rows: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it exactly once per row.

    Catalyst pushes a later filter through a projection by inlining the projected expression,
    which would reparse a message for every reference. It does not push through a generator.
    """
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_metrics_by_key(
    dfs: Iterable[DataFrame],
    keys: Sequence[str],
    metrics: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Sum ``metrics`` per key across DataFrames that each have some of them, defaulting to 0."""
    sums = (F.expr(f"nvl(sum({metric}), 0) AS {metric}") for metric in metrics)
    return union_all(dfs).groupBy(*keys).agg(*extra_aggs, *sums)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int = 1,
    first: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per key by descending ``order_by``, or ascending if ``first``.

    Spark applies the limit before the shuffle as well, so a hot key sends only ``limit`` rows
    from each input partition.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} {'ASC' if first else 'DESC'}"
    ranked = with_columns(rows, _rank=f"row_number() OVER ({window})")
    return ranked.filter(f"_rank <= {limit}").drop("_rank")


def cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def is_small(rows: DataFrame) -> bool:
    """Return whether the inputs of ``rows`` are too small to give every core a split."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )
    return sum(int(str(size)) for size in sizes) < cores(rows) * MIN_SPLIT_BYTES


def repartition_if_small(
    rows: DataFrame, *identity: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input so expensive work uses all cores. Large inputs are not shuffled.

    A streaming DataFrame has no size, so the size of the batch DataFrame ``like`` is used instead.
    """
    if is_small(rows if like is None else like):
        return rows.repartition(cores(rows), *identity)
    return rows
