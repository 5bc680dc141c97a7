"""Repair a backlog of dead letters in one pass, matching each against the stored table snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import MaterializedTable, ScratchSpace
from lakeward.functions.sql import field, identifier, literals
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS
from lakeward.operators.frames import with_columns, top_per_key, union_all
from lakeward.operators.merge import (
    key_changed_expr,
    key_columns,
    with_key_columns,
    pack_rows,
    patched_row_expr,
)
from lakeward.operators.repair.lookup import (
    AMBIGUOUS,
    NO_MATCH,
    UNIQUE,
    UNKNOWN_TABLE,
    Lookup,
    matched_on,
    build_repair_requests,
)
from lakeward.operators.skew import salted_join
from lakeward.session import run_concurrently
from lakeward.spec import TableSpec


def count_matches(
    letters: DataFrame,
    tables: Sequence[tuple[TableSpec, DataFrame]],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``status``, ``match_count`` and ``matched_on`` of each repairable dead letter."""
    letters = scratch.save(letters.filter("repairable")).rows
    output_cols = [*MESSAGE_ID_COLUMNS, "target_table", "status"]

    def match_table(spec: TableSpec, table: DataFrame) -> DataFrame:
        matches = Lookup(build_repair_requests(letters, spec), spec, scratch).matches(
            table
        )
        return matches.selectExpr(
            *output_cols, "match_count", f"{matched_on(spec)} AS matched_on"
        )

    known_tables = literals(spec.name for spec, _ in tables)
    unroutable = letters.filter(f"nvl(target_table NOT IN ({known_tables}), true)")
    matched = run_concurrently(
        letters.sparkSession, (partial(match_table, *table) for table in tables)
    )
    return union_all(
        [
            *matched,
            with_columns(unroutable, status=f"'{UNKNOWN_TABLE}'").select(*output_cols),
        ]
    )


def summarize_lookup_shapes(matches: DataFrame) -> DataFrame:
    """Summarize ``count_matches`` output to show how selective each set of lookup columns is."""
    return (
        matches.filter("match_count IS NOT NULL")
        .groupBy("target_table", "matched_on")
        .agg(
            F.expr("count(1) AS letters"),
            F.expr(f"count_if(status = '{NO_MATCH}') AS no_match"),
            F.expr(f"count_if(status = '{UNIQUE}') AS unique_match"),
            F.expr(f"count_if(status = '{AMBIGUOUS}') AS ambiguous"),
            F.expr("max(match_count) AS max_matches"),
        )
    )


def find_unique_matches(
    letters: DataFrame, table: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> MaterializedTable:
    """Return the requests that match exactly one row, with that row as ``stored``."""
    lookup = Lookup(build_repair_requests(letters, spec), spec, scratch)
    keys = key_columns(spec)
    unique = lookup.matches(table).filter(f"status = '{UNIQUE}'")
    unique = scratch.save(
        unique.selectExpr(
            *MESSAGE_ID_COLUMNS,
            "position",
            "op",
            "patch",
            f"{matched_on(spec)} AS matched_on",
            *keys,
        )
    )
    stored = pack_rows(table, spec, "stored")
    return scratch.save(
        salted_join(unique.rows, stored, keys, ["position"], longest=unique.count)
    )


def build_repaired_changelog(
    letters: DataFrame, table: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Build full changelog rows for uniquely matched dead letters, repairing each independently.

    An update that changes the key also emits a delete for the old row. It emits nothing if another
    stored row already has the new key.
    """
    matched = find_unique_matches(letters, table, spec, scratch)
    keys = key_columns(spec)
    existing_keys = with_columns(pack_rows(table, spec).select(*keys), taken="true")
    patched = _with_patched_row(matched.rows, spec)
    key_changes = salted_join(
        patched.filter("moves"),
        existing_keys,
        keys,
        ["position"],
        "left",
        matched.count,
    )
    valid = union_all(
        [patched.filter("NOT moves"), key_changes.filter("taken IS NULL")]
    )
    changes_expr = """stack(2, '-D', IF(op = 'D' OR moves, stored, NULL), '+U', IF(op = 'U', row, NULL))
        AS (row_kind, row)"""
    return valid.selectExpr(*MESSAGE_ID_COLUMNS, "position", changes_expr).filter(
        "row IS NOT NULL"
    )


def patch_rows(
    letters: DataFrame, table: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Apply each row's first uniquely matched update, adding its old key and a ``patched`` flag.

    A key change is skipped if the new key already exists or an earlier update also targets it.
    """
    keys = key_columns(spec)
    updates = find_unique_matches(letters.filter("op = 'U'"), table, spec, scratch).rows
    first_updates = _with_patched_row(
        top_per_key(updates, keys, "position", first=True), spec
    )
    stored = pack_rows(table, spec, "stored")
    key_changes = top_per_key(
        first_updates.filter("moves"), keys, "position", first=True
    )
    applied = union_all(
        [first_updates.filter("NOT moves"), key_changes.join(stored, keys, "left_anti")]
    )
    merged = stored.join(
        with_key_columns(applied, spec, "stored").select(*keys, "row"), keys, "left"
    )
    merged = with_columns(
        merged, patched="row IS NOT NULL", row="coalesce(row, stored)"
    )
    old_key_exprs = (
        f"{field('stored', name)} AS {identifier(f'old_{name}')}" for name in spec.key
    )
    return merged.selectExpr("row.*", *old_key_exprs, "patched")


def delete_rows(
    letters: DataFrame, table: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Return the table without the rows that are uniquely matched by a delete."""
    lookup = Lookup(
        build_repair_requests(letters.filter("op = 'D'"), spec), spec, scratch
    )
    keys = key_columns(spec)
    keys_to_delete = (
        lookup.matches(table).filter(f"status = '{UNIQUE}'").select(*keys).distinct()
    )
    return (
        pack_rows(table, spec).join(keys_to_delete, keys, "left_anti").select("row.*")
    )


def _with_patched_row(matches: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the patched ``row`` and its ``key_columns``, and flag key changes in ``moves``."""
    patched = with_key_columns(
        with_columns(matches, row=patched_row_expr(spec, "stored", "patch")), spec
    )
    return with_columns(patched, moves=key_changed_expr(spec, "stored", "row"))
