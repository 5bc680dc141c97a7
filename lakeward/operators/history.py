"""Row version history, and audits that need the replayed table state at each change.

Each key's changes are processed in order with ``with_window_aggregates``, which splits hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import field, literal, names_where, named_struct
from lakeward.operators.changelog import ACCEPTED, IS_EFFECTIVE
from lakeward.operators.envelopes import COMMIT_NUMBER, SEQUENCE_NUMBER
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.merge import (
    STORED_POSITION,
    key_columns,
    with_key_columns,
    aliased_key_columns,
    pack_rows,
)
from lakeward.operators.skew import (
    WindowAggregate,
    with_window_aggregates,
    previous,
    sum_before,
    upcoming,
)
from lakeward.spec import TableSpec

# A key's row immediately before a change, read as ``held.row``. It is null after a delete.
PREVIOUS_ROW = previous(
    "IF(row_kind <=> '-U', NULL, named_struct('row', IF(row_kind <=> '-D', NULL, row)))"
)


def replay_changes(
    table: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    aggregates: Mapping[str, WindowAggregate],
    scratch: ScratchSpace,
) -> DataFrame:
    """Prepend each stored row (null ``row_kind``) to its key's changes and add ``aggregates``."""
    stored = with_columns(pack_rows(table, spec), position=STORED_POSITION)
    timeline = union_all([with_key_columns(changes, spec), stored])
    return with_window_aggregates(
        timeline, key_columns(spec), "position", aggregates, scratch
    )


def change_history(
    table: DataFrame, changelog: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Return every version of every row with its validity period (SCD Type 2)."""
    changes = changelog.filter(IS_EFFECTIVE).select(
        "row_kind", "row", "position", "appended_at"
    )
    aggregates = {
        "earlier_versions": sum_before("IF(row_kind IN ('+I', '+U'), 1, 0)"),
        "closing": upcoming("struct(appended_at, row_kind)"),
    }
    versions = replay_changes(table, changes, spec, aggregates, scratch).filter(
        "NOT (row_kind <=> '-D')"
    )
    return versions.selectExpr(
        "row.*",
        "IF(row_kind IS NULL, 0, earlier_versions + 1) AS version_no",
        "appended_at AS valid_from",
        "closing.appended_at AS valid_to",
        "closing.row_kind AS closed_by",
    )


def audit_before_images(
    table: DataFrame, changelog: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Find before images that do not match the replayed row, which suggests a lost change."""
    changes = changelog.filter(f"verdict = '{ACCEPTED}'").selectExpr(
        "partition_id",
        "msg_offset",
        "row_kind",
        "row",
        "concat(position, array(bigint(image_no))) AS position",
    )
    mismatch_checks = {
        column: f"{field('row', column)} IS NOT NULL"
        f" AND NOT ({field('row', column)} <=> {field('held.row', column)})"
        for column in spec.columns
    }
    return (
        replay_changes(table, changes, spec, {"held": PREVIOUS_ROW}, scratch)
        .filter("row_kind IN ('-U', '-D')")
        .selectExpr(
            "partition_id",
            "msg_offset",
            *aliased_key_columns(spec),
            "row_kind",
            "IF(held.row IS NULL, 'noRow', 'mismatch') AS finding",
            f"IF(held.row IS NULL, NULL, {names_where(mismatch_checks)}) AS differing_columns",
        )
        .filter("finding = 'noRow' OR differing_columns IS NOT NULL")
    )


def audit_wiped_columns(
    table: DataFrame, changelog: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """Find updates that nulled values by omitting columns. Explicit nulls count as intentional."""
    omitted_checks = {
        c: f"NOT map_contains_key(image, {literal(m)})" for c, m in spec.members.items()
    }
    changes = changelog.filter(IS_EFFECTIVE).selectExpr(
        "partition_id",
        "msg_offset",
        "row_kind",
        "row",
        "position",
        f"{named_struct(omitted_checks)} AS left_out",
    )
    wiped_checks = {
        column: f"{field('left_out', column)} AND {field('held.row', column)} IS NOT NULL"
        for column in spec.columns
    }
    aggregates = {"held": PREVIOUS_ROW, "next_kind": upcoming("row_kind")}
    return (
        replay_changes(table, changes, spec, aggregates, scratch)
        .filter("row_kind = '+U'")
        .selectExpr(
            "partition_id",
            "msg_offset",
            *aliased_key_columns(spec),
            f"{names_where(wiped_checks)} AS wiped_columns",
            "next_kind IS NULL AS still_current",
        )
        .filter("wiped_columns IS NOT NULL")
    )


def find_stale_overwrites(changelog: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose last change to arrive is not their latest change in source order."""
    sequenced = with_columns(
        changelog.filter(IS_EFFECTIVE), scn=COMMIT_NUMBER, seq=SEQUENCE_NUMBER
    )
    sequenced = sequenced.filter("scn IS NOT NULL AND seq IS NOT NULL")
    change = "struct(scn, seq, row_kind, partition_id, msg_offset)"
    return (
        with_key_columns(sequenced, spec)
        .groupBy(*key_columns(spec))
        .agg(
            F.expr(f"max_by({change}, position) AS applied"),
            F.expr(f"max_by({change}, struct(scn, seq, position)) AS newest"),
        )
        .filter("array(applied.scn, applied.seq) < array(newest.scn, newest.seq)")
        .selectExpr(
            *aliased_key_columns(spec),
            "applied.scn AS applied_scn",
            "applied.row_kind AS applied_kind",
            "newest.scn AS newest_scn",
            "newest.row_kind AS newest_kind",
            "newest.partition_id",
            "newest.msg_offset",
        )
    )
