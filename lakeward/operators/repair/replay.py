"""Replay size-bounded groups of dead letters, each within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.operators.frames import cores, union_all
from lakeward.operators.repair.lookup import AMBIGUOUS, NO_MATCH, comparable_text
from lakeward.operators.skew import FEW_ROWS, slice_rows
from lakeward.session import register_module_by_value
from lakeward.spec import TableSpec

REPAIRED, KEY_CONFLICT = "repaired", "keyConflict"
# Each row or dead letter uses several kilobytes in Python, so limit how many are bundled together.
MEMBERS_PER_BUNDLE = 10_000

register_module_by_value(__name__)


def replay_groups(
    dead_letters: DataFrame, rows: DataFrame, size: int, spec: TableSpec, retry: bool
) -> DataFrame:
    """Return each ``request``'s final outcome and the before and after images of edited rows.

    Groups are independent, so many small groups are replayed together as one bundle.
    """
    bundle_size = min(slice_rows(rows), MEMBERS_PER_BUNDLE)
    num_bundles = max(
        min(cores(rows), size // FEW_ROWS + 1), math.ceil(size / bundle_size)
    )
    key_indices = [spec.comparable.index(column) for column in spec.key]

    def text_array_expr(row: str) -> str:
        return f"array({', '.join(comparable_text(spec, row, c) for c in spec.comparable)})"

    bundle_expr = f"int(pmod(xxhash64(group), {num_bundles})) AS bundle"
    patch_expr = f"IF(op = 'U', {text_array_expr('patch')}, NULL) AS patch"
    members = union_all(
        [
            rows.selectExpr(
                bundle_expr,
                "row",
                "passenger",
                "bystander",
                f"{text_array_expr('row')} AS values",
            ),
            dead_letters.selectExpr(
                bundle_expr,
                "patch AS row",
                "request",
                "position",
                f"{text_array_expr('wanted')} AS values",
                patch_expr,
            ),
        ]
    )
    outcome_exprs = (
        "string(NULL) AS outcome",
        "string(NULL) AS row_key",
        "int(NULL) AS pass",
    )
    event_schema = members.selectExpr(
        "request", *outcome_exprs, "row AS old", "row", "passenger"
    ).schema
    partitioned = (
        members.repartitionById(num_bundles, "bundle")
        if num_bundles > 1
        else members.coalesce(1)
    )
    return partitioned.groupBy("bundle").applyInArrow(
        lambda bundle: _build_replay_events(bundle, key_indices, retry), event_schema
    )


def _build_replay_events(bundle: pa.Table, key: list[int], retry: bool) -> pa.Table:
    members = bundle.select(["bystander", "position", "values", "patch"]).to_pylist()
    results, applied = _replay_members(members, key, retry)
    row_indices, request_indices = np.array(applied, np.int64).reshape(-1, 2).T
    is_edited, is_deleted = np.zeros((2, len(members)), bool)
    is_edited[row_indices], is_deleted[row_indices] = True, [
        members[i]["patch"] is None for i in request_indices
    ]

    # For each column, the last non-null patch value wins.
    row_structs = bundle["row"].combine_chunks()
    columns = []
    for column in row_structs.flatten():
        has_value = column.is_valid().to_numpy(False)[request_indices]
        source_indices = np.arange(len(members))
        source_indices[row_indices[has_value]] = request_indices[has_value]
        columns.append(column.take(source_indices))
    outcomes, row_keys, pass_numbers = zip(*results)
    events = {
        "request": bundle["request"],
        "outcome": pa.array(outcomes, pa.string()),
        "row_key": pa.array(row_keys, pa.string()),
        "pass": pa.array(pass_numbers, pa.int32()),
        "old": _build_struct_array(row_structs.flatten(), row_structs.type, is_edited),
        "row": _build_struct_array(columns, row_structs.type, is_edited & ~is_deleted),
        "passenger": bundle["passenger"],
    }
    return pa.table(events).filter(
        is_edited | events["outcome"].is_valid().to_numpy(False)
    )


def _build_struct_array(
    columns: list[pa.Array], kind: pa.StructType, is_valid: np.ndarray
) -> pa.Array:
    return pa.StructArray.from_arrays(
        columns, fields=list(kind), mask=pa.array(~is_valid)
    )


def _replay_members(
    members: list[dict], key: list[int], retry: bool
) -> tuple[list[tuple], list[tuple]]:
    """Return each member's result and the applied repairs as ordered (row, request) index pairs."""
    request_indices = [
        i for i, member in enumerate(members) if member["position"] is not None
    ]
    lookup_values = (
        value
        for i in request_indices
        for value in _non_null_values(members[i]["values"]).items()
    )
    rows = _RowIndex(key, lookup_values)
    results = [(None, None, None)] * len(members)
    applied = []
    row_indices = (i for i, member in enumerate(members) if member["position"] is None)
    for index in sorted(row_indices, key=lambda i: members[i]["bystander"]):
        rows.add(index, _non_null_values(members[index]["values"]))
    pending = sorted(request_indices, key=lambda i: members[i]["position"])
    pass_number = 1
    while pending:
        failed = []
        for index in pending:
            request = members[index]
            outcome, row_id, row_key = rows.repair(
                _non_null_values(request["values"]), request["patch"]
            )
            results[index] = outcome, row_key, pass_number
            if outcome == REPAIRED:
                applied.append((row_id, index))
            else:
                failed.append(index)
        pending = failed if retry and len(failed) < len(pending) else []
        pass_number += 1
    return results, applied


def _non_null_values(values: list[str | None]) -> dict[int, str]:
    return {column: value for column, value in enumerate(values) if value is not None}


class _RowIndex:
    """In-memory index of a bundle's rows, by key and by each of the ``lookup_values``."""

    def __init__(self, key: list[int], lookup_values: Iterable[tuple[int, str]]):
        self._key_columns = key
        self._rows: dict[int, dict[int, str]] = {}
        self._by_key: dict[tuple[str, ...], int] = {}
        self._by_value: dict[tuple[int, str], set[int]] = {
            value: set() for value in lookup_values
        }

    def add(self, row_id: int, row: dict[int, str]) -> None:
        """Index a row. If several rows share a key, only the first is kept."""
        if self._by_key.setdefault(self._key(row), row_id) == row_id:
            self._rows[row_id] = row
            for row_ids in self._holders(row):
                row_ids.add(row_id)

    def repair(self, wanted: dict[int, str], patch: list[str | None] | None) -> tuple:
        """Patch the unique row matching ``wanted``, or delete it if ``patch`` is None."""
        row_ids = min((self._by_value[value] for value in wanted.items()), key=len)
        matches = list(
            islice((i for i in row_ids if wanted.items() <= self._rows[i].items()), 2)
        )
        if len(matches) != 1:
            return AMBIGUOUS if matches else NO_MATCH, None, None
        (row_id,) = matches
        old = self._rows[row_id]
        new = old | _non_null_values(patch or [])
        row_key = "|".join(self._key(old))
        if self._by_key.get(self._key(new), row_id) != row_id:
            return KEY_CONFLICT, row_id, row_key
        del self._by_key[self._key(old)]
        for row_ids in self._holders(old):
            row_ids.remove(row_id)
        if patch is not None:
            self.add(row_id, new)
        return REPAIRED, row_id, row_key

    def _holders(self, row: dict[int, str]) -> Iterator[set[int]]:
        return (
            self._by_value[value] for value in row.items() if value in self._by_value
        )

    def _key(self, row: dict[int, str]) -> tuple[str, ...]:
        return tuple(row[column] for column in self._key_columns)
