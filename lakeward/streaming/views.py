"""Ingest jobs that also incrementally maintain a materialized view of their target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import identifier, period_start
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.history import PREVIOUS_ROW, replay_changes
from lakeward.operators.merge import (
    key_columns,
    with_key_columns,
    aliased_key_columns,
    with_change_kind,
)
from lakeward.session import run_concurrently
from lakeward.sinks.tables import ParquetTable
from lakeward.streaming.ingest import IngestJob
from lakeward.streaming.ordering import OrderedJob
from lakeward.streaming.runner import Batch


@dataclass(frozen=True, kw_only=True)
class ViewJob(IngestJob):
    """Ingest into one ``ParquetTable`` and maintain a derived table at the ``report`` path.

    The report reflects this job's changes only, so no other job should write to the target table.
    """

    report: str

    def __post_init__(self) -> None:
        super().__post_init__()
        if len(self.routes) != 1 or not isinstance(self.table, ParquetTable):
            raise ValueError("a derived view follows exactly one Parquet table")

    @property
    def table(self) -> ParquetTable:
        return self.routes[0].table

    def result(self, spark: SparkSession) -> DataFrame:
        return ParquetTable(spark, self.report).read()

    def rows_before(self, batch: Batch, changes_df: DataFrame) -> DataFrame:
        """Return the pre-batch ``touched_rows``, checkpointed because a retry cannot reread them."""
        return batch.remember("before", partial(self.touched_rows, changes_df))

    def touched_rows(self, changes_df: DataFrame) -> DataFrame:
        spec = self.table.spec
        keys_df = (
            with_key_columns(changes_df, spec)
            .selectExpr(*aliased_key_columns(spec))
            .distinct()
        )
        return self.table.read().join(keys_df, list(spec.key), "left_semi")


@dataclass(frozen=True, kw_only=True)
class CommitDeltasJob(ViewJob, OrderedJob):
    """Publish the net row changes for each ``period_seconds`` window of arrival time.

    A window that spans batches is carried forward and republished as more changes arrive.
    """

    period_seconds: int = 10

    def write_tables(self, batch: Batch, classified_df: DataFrame) -> None:
        changes_df = self.changes(classified_df, self.routes[0])
        publish = partial(
            self._publish, batch, changes_df, self.rows_before(batch, changes_df)
        )
        run_concurrently(
            batch.spark, [publish, partial(super().write_tables, batch, classified_df)]
        )

    def _publish(
        self, batch: Batch, changes_df: DataFrame, before_df: DataFrame
    ) -> None:
        spec = self.table.spec
        windows = self._spans(changes_df, before_df, batch.scratch)
        for open_window_df in batch.recall("open"):
            windows = self._continued(open_window_df, windows)
        windows = batch.scratch.save(windows, latest="string(max(commit_start))")
        latest_start = F.lit(windows.figures["latest"]).cast("timestamp_ntz")
        batch.remember(
            "open", lambda: windows.rows.filter(F.col("commit_start") == latest_start)
        )
        deltas_df = with_change_kind(windows.rows, spec, "old", "new").selectExpr(
            "commit_start",
            *aliased_key_columns(spec),
            "change_kind",
            "changes",
            "old",
            "new",
        )
        batch.upsert(
            self.report,
            deltas_df,
            ("commit_start", *spec.key),
            gone="change_kind IS NULL",
        )

    def _spans(
        self, changes_df: DataFrame, before_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the ``changes`` count and the ``old`` and ``new`` row for each key and window."""
        spec = self.table.spec
        window_start = period_start("appended_at", self.period_seconds)
        last_changes_df = (
            with_columns(with_key_columns(changes_df, spec), commit_start=window_start)
            .groupBy(*self._span_id)
            .agg(
                F.expr(
                    "max_by(struct(position, row_kind, row), position) AS last_change"
                ),
                F.expr("count(1) AS changes"),
            )
            .select("commit_start", "changes", "last_change.*")
        )
        replayed_df = replay_changes(
            before_df, last_changes_df, spec, {"held": PREVIOUS_ROW}, scratch
        )
        return replayed_df.filter("row_kind IS NOT NULL").selectExpr(
            *self._span_id,
            "changes",
            "held.row AS old",
            "IF(row_kind = '-D', NULL, row) AS new",
        )

    def _continued(self, earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
        combined_df = union_all(
            [with_columns(earlier_df, part="0"), with_columns(later_df, part="1")]
        )
        return combined_df.groupBy(*self._span_id).agg(
            F.expr("sum(changes) AS changes"),
            F.expr("min_by(old, part) AS old"),
            F.expr("max_by(new, part) AS new"),
        )

    @property
    def _span_id(self) -> list[str]:
        return [*key_columns(self.table.spec), "commit_start"]


@dataclass(frozen=True, kw_only=True)
class ControlTotalsJob(ViewJob):
    """Incrementally maintain a row count and ``sums`` of SQL expressions per ``group_by``.

    For the affected keys, each batch subtracts the table's rows before the write and adds its rows
    after the write. CDC before images are not used, because they may be stale or partial.
    """

    group_by: Sequence[str]
    sums: Mapping[str, str]

    def write_tables(self, batch: Batch, classified_df: DataFrame) -> None:
        changes_df = self.changes(classified_df, self.routes[0])
        before_df = self.rows_before(batch, changes_df)
        super().write_tables(batch, classified_df)
        totals_df = batch.remember(
            "totals", partial(self._totals, batch, changes_df, before_df)
        )
        group_key_sql = f"to_json(struct({', '.join(map(identifier, self.group_by))}))"
        batch.upsert(
            self.report,
            with_columns(totals_df, _group=group_key_sql),
            ["_group"],
            gone="row_count = 0",
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return super().result(spark).drop("_group")

    def _totals(
        self, batch: Batch, changes_df: DataFrame, before_df: DataFrame
    ) -> DataFrame:
        if not (previous_totals := batch.recall("totals")):
            return self._summed(self.table.read(), "+")
        partial_totals = [
            previous_totals[0].filter("row_count != 0"),
            self._summed(before_df, "-"),
            self._summed(self.touched_rows(changes_df), "+"),
        ]
        aggregates = (
            F.sum(name).cast(previous_totals[0].schema[name].dataType).alias(name)
            for name in ("row_count", *self.sums)
        )
        return union_all(partial_totals).groupBy(*self.group_by).agg(*aggregates)

    def _summed(self, df: DataFrame, sign: str) -> DataFrame:
        sums = {"row_count": "1", **self.sums}
        return df.groupBy(*self.group_by).agg(
            *(
                F.expr(f"{sign}nvl(sum({expr}), 0)").alias(name)
                for name, expr in sums.items()
            )
        )
