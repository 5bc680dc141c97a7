"""Verify that merges match a sequential replay for every short change history of a key."""

from itertools import product

import pytest

from lakeward.operators import merge
from tests.helpers import SMALL, assert_same_rows

KINDS = [("+I", True), ("+I", False), ("+U", True), ("+U", False), ("-D", True)]


@pytest.fixture(scope="module")
def histories():
    """Return each key's stored row (or ``None``) and up to four changes with ``a`` set or null."""
    sequences = (ops for length in range(5) for ops in product(KINDS, repeat=length))
    return [
        (
            (key, "stored", "stored") if is_stored else None,
            [
                (
                    row_kind,
                    (key, f"a{position}" if has_value else None, "stored"),
                    [position],
                )
                for position, (row_kind, has_value) in enumerate(ops)
            ],
        )
        for key, (ops, is_stored) in enumerate(product(sequences, (True, False)))
    ]


@pytest.fixture(scope="module")
def inputs(spark, histories):
    schema = (
        f"row_kind string, row {SMALL.row_type.simpleString()}, position array<long>"
    )
    target_df = spark.createDataFrame(
        [row for row, _ in histories if row], SMALL.row_type
    )
    return (
        target_df,
        spark.createDataFrame(sum((changes for _, changes in histories), []), schema),
        SMALL,
    )


def replay_changes(row, changes, as_patches=False):
    for row_kind, new_row, _ in changes:
        if as_patches and row_kind == "+U" and row:
            new_row = tuple(
                old if new is None else new for old, new in zip(row, new_row)
            )
        row = None if row_kind == "-D" else new_row
    return row


def test_full_row_changes_match_replay(inputs, histories):
    expected_rows = (replay_changes(*history) for history in histories)
    assert_same_rows(merge.apply_changes(*inputs), filter(None, expected_rows))


def test_patches_discard_values_preceding_insert_or_delete(inputs, histories):
    expected_rows = (replay_changes(*history, as_patches=True) for history in histories)
    assert_same_rows(merge.apply_patches(*inputs), filter(None, expected_rows))


def test_net_changes(inputs, histories):
    expected = []
    for old_row, changes in histories:
        new_row = replay_changes(old_row, changes)
        if old_row and new_row and old_row != new_row:
            expected.append((*new_row, "update", "a"))
        elif old_row != new_row:
            expected.append(
                (*(new_row or old_row), "insert" if new_row else "delete", None)
            )
    assert_same_rows(merge.net_changes(*inputs), expected)
