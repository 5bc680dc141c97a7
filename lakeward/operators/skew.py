"""Skew-resistant window aggregates and joins.

Both use a sparse hash sample of about one row per slice. Each key is split in proportion to its
frequency in the sample, so ordinary keys stay whole and hot keys are split into many slices.
Sampling affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import MaterializedTable, ScratchSpace
from lakeward.operators.frames import cores, with_columns

SLICE_ROWS_SETTING = "spark.lakeward.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
BROADCAST_ROWS_SETTING = "spark.lakeward.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
# Up to this many rows are faster to process in one task than to shuffle.
FEW_ROWS = 1000
# Samples are broadcast, so they are capped at this many fixed-width rows.
MAX_SAMPLE_ROWS = 100_000
SLICES_PER_CORE = 8

_STATIC_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def slice_rows(rows: DataFrame) -> int:
    """Return the target slice size: the number of rows per key that one task should process."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_broadcast_row_limit(rows: DataFrame) -> int:
    """Return the maximum number of narrow rows to broadcast."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Return a narrow table's rows, with a broadcast hint if their count is within the limit."""
    return (
        F.broadcast(table.rows)
        if table.count <= get_broadcast_row_limit(table.rows)
        else table.rows
    )


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the auto-broadcast threshold only to AQE runtime sizes, not estimates.

    Spark estimates exploded arrays at the size of their compressed source files, and would build a
    hash table many times that size on the driver. Explicit broadcast hints are unaffected.
    """
    conf = spark.conf
    with ExitStack() as cleanup:
        if (static_threshold := conf.get(_STATIC_BROADCAST_THRESHOLD_SETTING)) != "-1":
            adaptive_threshold = (
                conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_SETTING, None)
                or static_threshold
            )
            for name, value in (
                (_ADAPTIVE_BROADCAST_THRESHOLD_SETTING, adaptive_threshold),
                (_STATIC_BROADCAST_THRESHOLD_SETTING, "-1"),
            ):
                if (original_value := conf.get(name, None)) is None:
                    cleanup.callback(conf.unset, name)
                elif original_value != value:
                    cleanup.callback(conf.set, name, original_value)
                conf.set(name, value)
        yield


def coalesce_if_small(table: MaterializedTable) -> DataFrame:
    """Coalesce a small table to one partition so it can be grouped or joined without a shuffle."""
    return table.rows.coalesce(1) if table.count <= FEW_ROWS else table.rows


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the rows with the same key that precede, or follow, the current row.

    The SQL templates define the window function (``window``), the partial aggregate of a whole
    slice (``summary``), and how to merge the in-slice result with the other slices (``combine``).
    """

    value: str
    window: str
    summary: str
    combine: str
    direction: str = "ASC"

    def over(self, value: str, keys: Sequence[str], order_by: str) -> str:
        return f"""{self.window.format(value=value)} OVER (
            PARTITION BY {", ".join(keys)} ORDER BY {order_by} {self.direction}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def previous(value: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    summary = "max_by({value}, IF({value} IS NULL, NULL, {order}))"
    return WindowAggregate(
        value, "last({value}, true)", summary, "coalesce({inside}, {outside})"
    )


def upcoming(value: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    summary = "min_by({value}, IF({value} IS NULL, NULL, {order}))"
    return WindowAggregate(
        value, "last({value}, true)", summary, "coalesce({inside}, {outside})", "DESC"
    )


def max_before(value: str) -> WindowAggregate:
    return WindowAggregate(
        value, "max({value})", "max({value})", "greatest({inside}, {outside})"
    )


def sum_before(value: str) -> WindowAggregate:
    return WindowAggregate(
        value, "sum({value})", "sum({value})", "nvl({inside}, 0) + nvl({outside}, 0)"
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, WindowAggregate],
    scratch: ScratchSpace,
    longest: int | None = None,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and sorted by the ``order_by`` column.

    The ``keys`` columns must be non-null. ``longest`` is an optional upper bound on the rows per
    key. Without it, the rows are materialized and counted.
    """
    rows, is_sliced = _slice_if_large(rows, keys, order_by, scratch, longest)
    if is_sliced:
        return _aggregate_across_slices(rows, keys, order_by, aggregates)
    result_exprs = {
        name: agg.combine.format(
            inside=agg.over(agg.value, keys, order_by), outside="NULL"
        )
        for name, agg in aggregates.items()
    }
    return with_columns(rows, **result_exprs)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
    longest: int | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` with few rows per key, salting any hot keys.

    The ``identity`` columns distinguish rows with the same join key and determine their salt.
    ``longest`` is an optional upper bound on the rows per key.
    """
    if longest is not None and longest <= slice_rows(rows):
        return rows.join(lookup, list(keys), how)
    stride = slice_rows(rows) if longest is None else _sampling_stride(rows, longest)
    key_hash = _hash_expr(keys)
    row_hash = _hash_expr([*keys, *identity])
    hot_keys = (
        rows.filter(f"pmod({row_hash}, {stride}) = 0")
        .groupBy(F.expr(key_hash).alias("_key_hash"))
        .agg(F.expr("count(1) AS _salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_SAMPLE_ROWS)
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = with_columns(df, _key_hash=key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_columns(joined, _salt=salt_expr).drop("_key_hash", "_salts")

    salted_rows = with_salt(rows, f"pmod(xxhash64({row_hash}), nvl(_salts, 1))")
    replicated_lookup = with_salt(lookup, "explode(sequence(0L, nvl(_salts, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: MaterializedTable,
    keys: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup``, broadcasting it if small and salting otherwise."""
    if lookup.count <= get_broadcast_row_limit(rows):
        return rows.join(F.broadcast(lookup.rows), list(keys))
    return salted_join(rows, lookup.rows, keys, identity)


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def _sampling_stride(rows: DataFrame, row_count: int) -> int:
    """Return N such that sampling one in N rows yields enough slices to keep every core busy."""
    target_stride = min(slice_rows(rows), row_count // (SLICES_PER_CORE * cores(rows)))
    return max(target_stride, 2 * row_count // MAX_SAMPLE_ROWS, 1)


def _slice_if_large(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    scratch: ScratchSpace,
    longest: int | None,
) -> tuple[DataFrame, bool]:
    slice_size = slice_rows(rows)
    if longest is not None and longest <= slice_size:
        return rows, False
    table = scratch.save(rows)
    if table.count <= slice_size:
        return table.rows, False
    return _assign_slices(table, keys, order_by, scratch), True


def _assign_slices(
    table: MaterializedTable, keys: Sequence[str], order_by: str, scratch: ScratchSpace
) -> DataFrame:
    """Range-partition each key's rows into slices, using sampled rows as boundaries.

    Adds ``_slice``, the number of the key's boundaries at or before the row, and ``_is_cut``,
    whether the key has any boundaries.
    """
    stride = _sampling_stride(table.rows, table.count)
    rows = with_columns(table.rows, _key_hash=_hash_expr(keys), _slice="0")
    boundaries = scratch.save(
        rows.filter(f"pmod({_hash_expr(['_key_hash', order_by])}, {stride}) = 0")
        .limit(MAX_SAMPLE_ROWS)
        .groupBy("_key_hash")
        .agg(F.expr(f"sort_array(collect_list({order_by})) AS _cuts")),
        most="nvl(max(size(_cuts)), 0)",
    )
    rows = rows.join(F.broadcast(boundaries.rows), "_key_hash", "left")
    # Unroll the binary search so it stays in codegen, which avoids copying the array per row.
    for bit in reversed(range(boundaries.figures["most"].bit_length())):
        step = 1 << bit
        boundary_reached = f"get(_cuts, _slice + {step - 1}) <= {order_by}"
        rows = with_columns(
            rows, _slice=f"IF({boundary_reached}, _slice + {step}, _slice)"
        )
    return with_columns(rows, _is_cut="_cuts IS NOT NULL").drop("_key_hash", "_cuts")


def _aggregate_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Evaluate windows per slice, then merge in partial aggregates from the key's other slices."""
    slice_keys = [*keys, "_slice"]
    summary_exprs = [
        F.expr(agg.summary.format(value=agg.value, order=order_by)).alias(f"_{name}")
        for name, agg in aggregates.items()
    ]
    cross_slice_exprs = [
        f"{agg.over(f'_{name}', keys, '_slice')} AS _{name}"
        for name, agg in aggregates.items()
    ]
    slice_summaries = sliced.filter("_is_cut").groupBy(*slice_keys).agg(*summary_exprs)
    joined = sliced.join(
        slice_summaries.selectExpr(*slice_keys, *cross_slice_exprs), slice_keys, "left"
    )
    result_exprs = {
        name: agg.combine.format(
            inside=agg.over(agg.value, slice_keys, order_by), outside=f"_{name}"
        )
        for name, agg in aggregates.items()
    }
    return with_columns(joined, **result_exprs).drop(
        "_slice", "_is_cut", *(f"_{name}" for name in aggregates)
    )
