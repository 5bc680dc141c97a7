"""Apply changes to a table.

Each change has a ``row_kind``, a typed ``row`` and a ``position`` for ordering. Every merge first
reduces changes to one per key, with partial aggregation before the shuffle to avoid hot-key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import (
    any_of,
    field,
    fields,
    identifier,
    names_where,
    named_struct,
)
from lakeward.operators.frames import with_columns, top_per_key, union_all
from lakeward.spec import TableSpec

# An empty position sorts stored rows before every change.
STORED_POSITION = "CAST(array() AS ARRAY<BIGINT>)"


def key_columns(spec: TableSpec) -> list[str]:
    """Return generic key column names that cannot collide with changelog columns."""
    return [f"key_{index}" for index in range(len(spec.key))]


def aliased_key_columns(spec: TableSpec) -> list[str]:
    """Return expressions that alias the ``key_columns`` back to their table column names."""
    return [
        f"{alias} AS {identifier(key)}"
        for key, alias in zip(spec.key, key_columns(spec))
    ]


def with_key_columns(df: DataFrame, spec: TableSpec, row_col: str = "row") -> DataFrame:
    """Add the ``key_columns``, extracted from the struct column ``row_col``."""
    return with_columns(df, **dict(zip(key_columns(spec), fields(row_col, spec.key))))


def pack_rows(
    table: DataFrame, spec: TableSpec, row_col: str = "row", *extra_cols: str
) -> DataFrame:
    """Select the ``key_columns``, the full row packed into a struct, and ``extra_cols``."""
    row_expr = named_struct({column: identifier(column) for column in spec.columns})
    key_exprs = (
        f"{identifier(key)} AS {alias}"
        for key, alias in zip(spec.key, key_columns(spec))
    )
    return table.selectExpr(*key_exprs, f"{row_expr} AS {row_col}", *extra_cols)


def patched_row_expr(spec: TableSpec, row: str, patch: str) -> str:
    """Build a struct expression that overwrites ``row`` with the non-null values of ``patch``."""
    return named_struct(
        {c: f"coalesce({field(patch, c)}, {field(row, c)})" for c in spec.columns}
    )


def differing_columns(
    spec: TableSpec,
    left: str,
    right: str,
    normalizers: Mapping[str, Callable[[str], str]] | None = None,
) -> str:
    """Build an expression for the comma-separated names of columns that differ (null-safe)."""

    def normalize(row: str, column: str) -> str:
        return (normalizers or {}).get(column, str)(field(row, column))

    return names_where(
        {
            c: f"NOT ({normalize(left, c)} <=> {normalize(right, c)})"
            for c in spec.columns
        }
    )


def latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key, including deletes, with its ``key_columns``."""
    return top_per_key(with_key_columns(changes, spec), key_columns(spec), "position")


def key_changed_expr(spec: TableSpec, old: str, new: str) -> str:
    """Build a predicate that is true if two rows have different keys, or null if either is null."""
    key_pairs = zip(fields(old, spec.key), fields(new, spec.key))
    return any_of(f"{before} != {after}" for before, after in key_pairs)


@dataclass(frozen=True)
class Edits:
    """Repairs computed from a table snapshot.

    Attributes:
        rows: Each repaired row's ``old`` value, its ``_stamp`` and, unless deleted, ``new`` value.
        seen: The table's ``parts`` at the time of the snapshot, if known.
        moves: Whether any row's key may have changed.
    """

    rows: DataFrame
    seen: list[str] | None = None
    moves: bool = True


def edits_to_changes(edits: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert edits to a delete for each vacated key and an upsert for each resulting row."""
    deleted_row = f"IF({key_changed_expr(spec, 'old', 'new')} IS NOT FALSE, old, NULL)"
    changes_expr = f"explode(map('-D', {deleted_row}, '+U', new)) AS (row_kind, row)"
    return edits.selectExpr("_stamp", changes_expr).filter("row IS NOT NULL")


def filter_valid_edits(
    edits: DataFrame, table: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Keep edits whose row still has the same ``_stamp`` in ``table`` and whose new key is free.

    A conflicting key change rejects the whole edit. The row keeps its key, which may block others.
    """
    keys = key_columns(spec)
    current_rows = pack_rows(table, spec, "row", "_stamp")
    unchanged = (
        with_key_columns(edits, spec, "old")
        .alias("own")
        .join(
            current_rows.alias("now"),
            F.expr(
                " AND ".join(f"own.{name} <=> now.{name}" for name in (*keys, "_stamp"))
            ),
            "left_semi",
        )
    )
    valid = scratch.save(
        unchanged, moves=f"count_if({key_changed_expr(spec, 'old', 'new')})"
    )
    if not valid.figures["moves"]:
        return valid.rows
    target_keys = current_rows.select(*keys).join(
        with_key_columns(valid.rows, spec, "new"), keys, "left_semi"
    )
    existing_keys = scratch.save(target_keys).rows
    previous_count = None
    while valid.count != previous_count:
        conflicting_keys = existing_keys.join(
            with_key_columns(valid.rows, spec, "old"), keys, "left_anti"
        )
        conflict_free = with_key_columns(valid.rows, spec, "new").join(
            conflicting_keys, keys, "left_anti"
        )
        previous_count = valid.count
        valid = scratch.save(conflict_free)
    return valid.rows


def join_before_and_after(
    table: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each key's ``stored`` row, final ``row`` and other columns of its latest change."""
    joined = pack_rows(table, spec, "stored").join(
        latest_changes(changes, spec), key_columns(spec), "full"
    )
    final_row = (
        "CASE WHEN row_kind IS NULL THEN stored WHEN row_kind != '-D' THEN row END"
    )
    return with_columns(joined, row=final_row)


def apply_changes(
    table: DataFrame, changes: DataFrame, spec: TableSpec, **extra_cols: str
) -> DataFrame:
    """Merge changes into the table. ``extra_cols`` are computed from ``join_before_and_after``."""
    merged = join_before_and_after(table, changes, spec).filter(
        "NOT (row_kind <=> '-D')"
    )
    return merged.selectExpr(
        "row.*", *(f"{sql} AS {name}" for name, sql in extra_cols.items())
    )


def net_changes(table: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the net change per key, omitting keys whose changes have no net effect."""
    affected = join_before_and_after(table, changes, spec).filter(
        "row_kind IS NOT NULL"
    )
    changed = with_change_kind(affected, spec, "stored", "row").filter(
        "change_kind IS NOT NULL"
    )
    result = with_columns(changed, row="coalesce(row, stored)")
    return result.selectExpr("row.*", "change_kind", "changed_columns")


def with_change_kind(df: DataFrame, spec: TableSpec, old: str, new: str) -> DataFrame:
    """Add ``change_kind`` (null for identical rows) and, for updates, ``changed_columns``."""
    both_exist = f"{old} IS NOT NULL AND {new} IS NOT NULL"
    df = with_columns(
        df,
        changed_columns=f"IF({both_exist}, {differing_columns(spec, old, new)}, NULL)",
    )
    kind_expr = f"""CASE WHEN changed_columns IS NOT NULL THEN 'update'
        WHEN {old} IS NULL AND {new} IS NOT NULL THEN 'insert'
        WHEN {old} IS NOT NULL AND {new} IS NULL THEN 'delete' END"""
    return with_columns(df, change_kind=kind_expr)


def apply_patches(table: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge changes into the table, with partial updates that write only their non-null columns.

    No replay is needed: each column takes the last value written to it, unless a later insert or
    delete reset the row. Both can be computed with plain aggregates.
    """
    stored = with_columns(
        pack_rows(table, spec), row_kind="'+I'", position=STORED_POSITION
    )
    events = union_all(
        [stored, with_key_columns(changes.select("row_kind", "row", "position"), spec)]
    )
    last_value_aggs, final_values = [], {}
    for index, column in enumerate(spec.columns):
        value, last_col = field("row", column), f"last_{index}"
        versioned_value = named_struct({"position": "position", "value": value})
        is_written = f"row_kind != '-D' AND {value} IS NOT NULL"
        last_value_aggs.append(
            F.expr(f"max(IF({is_written}, {versioned_value}, NULL)) AS {last_col}")
        )
        final_values[column] = (
            f"IF({last_col}.position < reset_at, NULL, {last_col}.value)"
        )
    aggregated = events.groupBy(*key_columns(spec)).agg(
        F.expr("max_by(row_kind, position) AS last_kind"),
        F.expr("max(IF(row_kind = '+U', NULL, position)) AS reset_at"),
        *last_value_aggs,
    )
    columns = (
        f"{value} AS {identifier(column)}" for column, value in final_values.items()
    )
    return aggregated.filter("last_kind != '-D'").selectExpr(*columns)


def compact_changelog(changes: DataFrame, order_by: str) -> DataFrame:
    """Return the latest change by ``order_by`` and a change count per ``topic`` and ``row_key``."""
    latest_expr = (
        f"max_by(struct(row_kind, partition_id, msg_offset, appended_at), {order_by})"
    )
    return (
        changes.groupBy("topic", "row_key")
        .agg(F.expr(f"{latest_expr} AS last_change"), F.expr("count(1) AS changes"))
        .select("topic", "row_key", "last_change.*", "changes")
    )
