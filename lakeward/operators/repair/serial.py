"""Repair a table in parallel, with the same result as applying its dead letters serially.

Each dead letter must see all earlier repairs: a rename can let a later one match the row, and a
delete can make an ambiguous lookup unique. Most dead letters are independent, however, so they are
split into groups that tasks replay in parallel. A dependency chain therefore needs no more jobs
than a single dead letter. Each task handles at most one slice of a group's dead letters. Slices
for a hot row run sequentially, each starting from the rows produced by the previous slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeward.folders import Folder, MaterializedTable, ScratchSpace
from lakeward.operators.frames import with_columns, top_per_key, union_all
from lakeward.operators.merge import (
    key_changed_expr,
    key_columns,
    with_key_columns,
    pack_rows,
)
from lakeward.operators.repair.groups import RepairScope
from lakeward.operators.repair.lookup import AMBIGUOUS, Lookup
from lakeward.operators.repair.replay import REPAIRED, replay_groups
from lakeward.operators.skew import (
    with_window_aggregates,
    broadcast_if_small,
    slice_rows,
    sum_before,
)
from lakeward.spec import TableSpec

_VERDICT_COLUMNS = ("request", "outcome", "row_key", "pass")


@dataclass(frozen=True)
class RepairResult:
    """The outcomes and edited rows for a batch of dead letters, materialized as one table."""

    events: MaterializedTable

    @property
    def outcomes(self) -> DataFrame:
        """Each request's ``outcome``, matched pre-patch ``row_key`` and ``repaired_in_pass``."""
        outcomes = self.events.rows.filter("outcome IS NOT NULL").selectExpr(
            "request.*",
            "outcome",
            "row_key",
            f"IF(outcome = '{REPAIRED}', pass, NULL) AS repaired_in_pass",
        )
        return outcomes.drop("position", "op", "wanted", "patch", "defect")

    @property
    def edits(self) -> DataFrame:
        """Each repaired row's ``old`` image, ``new`` image (null if deleted) and ``_stamp``."""
        edited = self.events.rows.filter("old IS NOT NULL")
        return edited.selectExpr("old", "row AS new", "passenger AS _stamp")

    @property
    def moves(self) -> bool:
        """Whether any row's key changed."""
        return self.events.figures["moves"] > 0


def repair_in_order(
    requests: DataFrame,
    table: DataFrame,
    spec: TableSpec,
    scratch: ScratchSpace,
    retry: bool = False,
    output_path: Folder | None = None,
) -> RepairResult:
    """Apply requests from ``build_repair_requests`` in ``position`` order.

    With ``retry``, failed requests are retried until a pass repairs nothing. The table's optional
    ``_stamp`` column is passed through. The result is saved to ``output_path``, which defaults to
    a new scratch folder.
    """
    stamp_expr = "_stamp" if "_stamp" in table.columns else "0"
    rows = pack_rows(table, spec, "row", f"{stamp_expr} AS passenger")
    events = _RepairReplayer(spec, scratch, requests.columns).events(
        requests, rows, retry
    )
    key_change_count_expr = f"count_if({key_changed_expr(spec, 'old', 'row')})"
    return RepairResult(
        (output_path or scratch.new_folder()).save(events, moves=key_change_count_expr)
    )


@dataclass(frozen=True)
class _RepairReplayer:
    spec: TableSpec
    scratch: ScratchSpace
    request_columns: list[str]

    def events(self, requests: DataFrame, rows: DataFrame, retry: bool) -> DataFrame:
        """Return request outcomes and each edited row's ``old``, final ``row`` and ``passenger``."""
        lookup = Lookup(requests.select(self.request_columns), self.spec, self.scratch)
        request_expr = f"struct({', '.join(self.request_columns)})"
        scope = RepairScope(lookup, rows, self.scratch)
        rejected = union_all(
            [lookup.requests.filter("defect IS NOT NULL"), scope.vague]
        )
        outcome_expr = f"nvl(defect, '{AMBIGUOUS}') AS outcome"
        events = [rejected.selectExpr(f"{request_expr} AS request", outcome_expr)]
        if lookup.is_few:
            dead_letters, scoped_rows = (
                with_columns(df, group="0L") for df in (scope.letters, scope.rows)
            )
        else:
            dead_letters, scoped_rows = scope.grouped()

        slice_size = slice_rows(requests)
        if lookup.size > slice_size:
            hot_group_counts = self.scratch.save(
                dead_letters.groupBy("group").count().filter(f"count > {slice_size}")
            )
            hot_groups = broadcast_if_small(hot_group_counts)
            if hot_group_counts.count:
                hot_inputs = (
                    df.join(hot_groups, "group", "left_semi")
                    for df in (dead_letters, scoped_rows)
                )
                events.append(self._slice_by_slice(*hot_inputs, slice_size, retry))
            dead_letters, scoped_rows = (
                df.join(hot_groups, "group", "left_anti")
                for df in (dead_letters, scoped_rows)
            )
        dead_letters = with_columns(dead_letters, request=request_expr)
        replayed = replay_groups(
            dead_letters, scoped_rows, scope.size, self.spec, retry
        )
        return union_all([replayed, *events])

    def _slice_by_slice(
        self, dead_letters: DataFrame, rows: DataFrame, slice_size: int, retry: bool
    ) -> DataFrame:
        """Replay one slice of every group per iteration, matching against those groups' rows."""
        aggregates = {"earlier": sum_before("1")}
        queued = dead_letters.select("group", *self.request_columns)
        queued = with_window_aggregates(
            queued, ["group"], "position", aggregates, self.scratch
        )
        queued = with_columns(
            queued, turn=f"earlier DIV {slice_size}"
        ).sortWithinPartitions("turn")
        queued = self.scratch.save(queued, turns="max(turn) + 1")
        rows = top_per_key(rows, key_columns(self.spec), "bystander", first=True)
        rows = with_columns(
            rows, passenger="struct(row, passenger, false AS is_edited)"
        )
        rows = self._saved_rows(rows)
        outcomes = []
        repaired_count = 0
        for slice_index in range(queued.figures["turns"]):
            events, rows = self._advance(
                queued.rows.filter(f"turn = {slice_index}"), rows, retry=False
            )
            outcomes.append(
                events.rows.filter("outcome IS NOT NULL").select(*_VERDICT_COLUMNS)
            )
            repaired_count += events.figures["repaired"]
        outcomes = union_all(outcomes)
        if retry and 0 < repaired_count < queued.count:
            failed = outcomes.filter(f"outcome != '{REPAIRED}'").select("request.*")
            events, rows = self._advance(failed, rows, retry=True)
            retry_outcomes = events.rows.filter("outcome IS NOT NULL").select(
                *_VERDICT_COLUMNS
            )
            retry_outcomes = retry_outcomes.withColumn(
                "pass", retry_outcomes["pass"] + 1
            )
            outcomes = outcomes.filter(f"outcome = '{REPAIRED}'").unionByName(
                retry_outcomes
            )
        edited = rows.filter("passenger.is_edited")
        edited = edited.selectExpr("passenger.row AS old", "row", "passenger.passenger")
        return union_all([outcomes, edited])

    def _advance(
        self, requests: DataFrame, rows: DataFrame, retry: bool
    ) -> tuple[MaterializedTable, DataFrame]:
        """Apply requests and return their events and the new rows. Deleted rows remain as null."""
        repaired_count_expr = f"count_if(outcome = '{REPAIRED}')"
        events = self.scratch.save(
            self.events(requests, rows, retry), repaired=repaired_count_expr
        )
        edited = with_key_columns(
            events.rows.filter("old IS NOT NULL"), self.spec, "old"
        )
        unchanged = rows.join(edited, key_columns(self.spec), "left_anti")
        edited = with_columns(
            edited,
            passenger="struct(passenger.row, passenger.passenger, true AS is_edited)",
        )
        return events, self._saved_rows(union_all([unchanged, edited]))

    def _saved_rows(self, rows: DataFrame) -> DataFrame:
        return with_key_columns(
            self.scratch.save(rows.select("row", "passenger")).rows, self.spec
        )
