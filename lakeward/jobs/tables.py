"""Batch jobs that maintain a keyed table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.cipher import Rekey
from lakeward.functions.sql import identifier, literal
from lakeward.operators.changelog import IS_EFFECTIVE, Feed, validate_changes
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS, parse_envelopes
from lakeward.operators.frames import (
    with_columns,
    repartition_if_small,
    top_per_key,
    union_all,
)
from lakeward.operators.history import change_history
from lakeward.operators.merge import (
    key_columns,
    with_key_columns,
    aliased_key_columns,
    pack_rows,
)
from lakeward.operators.repair.bulk import delete_rows, patch_rows
from lakeward.operators.repair.lookup import parse_dead_letters
from lakeward.session import run_concurrently
from lakeward.sinks.logs import FolderLog
from lakeward.sinks.tables import KeyedTable, ParquetTable
from lakeward.sources.logs import StoredLog
from lakeward.spec import TableSpec

_BULK_REPAIR_HANDLERS = {"updates": patch_rows, "deletes": delete_rows}


@dataclass(frozen=True)
class CreateTable:
    """Create a Parquet table.

    Attributes:
        path: The directory of the new table.
        spec: The table definition.
        initial: Parquet data to initialise the table with. This data is never modified.
    """

    path: str
    spec: TableSpec
    initial: str | None = None

    def run(self, spark: SparkSession) -> None:
        ParquetTable.create(spark, self.path, self.spec, self.initial)


@dataclass(frozen=True)
class CompactTable:
    """Compact a Parquet table's pending changes so that plain Parquet readers see current data."""

    table: ParquetTable

    def run(self, spark: SparkSession) -> None:
        self.table.compact(force=True)


@dataclass(frozen=True, kw_only=True)
class FeedJob:
    """Base class for jobs that process the valid changes in a stored log.

    Attributes:
        source: The log to read.
        topic: The topic to select from the log.
        table: The table that the topic's changes apply to.
        rekey: Field re-encryption settings.
        delete_old_keys: Whether an update that changes the key also deletes the old row.
    """

    source: StoredLog
    topic: str
    table: KeyedTable
    rekey: Rekey = Rekey()
    delete_old_keys: bool = False

    def changelog(self, spark: SparkSession) -> DataFrame:
        parsed = parse_envelopes(
            repartition_if_small(self.source.read(spark), *MESSAGE_ID_COLUMNS)
        )
        feed = Feed(self.topic, self.table.spec, self.rekey)
        return validate_changes(parsed, feed, delete_old_keys=self.delete_old_keys)


@dataclass(frozen=True, kw_only=True)
class Backfill(FeedJob):
    """Upsert a stored log into a table in one commit, then compact the table. Idempotent."""

    def run(self, spark: SparkSession) -> None:
        self.table.merge(self.changelog(spark).filter(IS_EFFECTIVE))
        self.table.compact(force=True)


@dataclass(frozen=True, kw_only=True)
class DailyMerge(FeedJob):
    """Upsert a stored log day by day, and append stats to ``report`` once per ``run_name``."""

    report: FolderLog
    run_name: str

    def run(self, spark: SparkSession) -> None:
        with ScratchSpace(spark) as scratch:
            stats = merge_daily(
                self.changelog(spark).filter(IS_EFFECTIVE), self.table, scratch
            )
            self.report.append(stats, self.run_name)


@dataclass(frozen=True, kw_only=True)
class BuildHistory(FeedJob):
    """Overwrite the table at ``output`` with the full version history of every row.

    ``table`` provides the state before the log is applied, and is not modified.
    """

    output: str

    def run(self, spark: SparkSession) -> None:
        spec = self.table.spec
        with ScratchSpace(spark) as scratch:
            versions = change_history(
                self.table.read(), self.changelog(spark), spec, scratch
            )
            spec = replace(spec, schema=versions.schema, key=[*spec.key, "version_no"])
            ParquetTable.open_or_create(spark, self.output, spec).overwrite(versions)


@dataclass(frozen=True, kw_only=True)
class BulkRepair:
    """Apply a dead-letter backlog's ``updates`` or ``deletes`` to a table's rows in one pass.

    The result overwrites ``target``. ``table`` is not modified, so the job is idempotent.
    """

    source: StoredLog
    table: KeyedTable
    target: KeyedTable
    apply: str = "updates"

    def __post_init__(self) -> None:
        _require_distinct_target(self.table, self.target)
        if self.apply not in _BULK_REPAIR_HANDLERS:
            raise ValueError(
                f"cannot apply {self.apply!r}; use one of {list(_BULK_REPAIR_HANDLERS)}"
            )

    def run(self, spark: SparkSession) -> None:
        dead_letters = parse_dead_letters(
            repartition_if_small(self.source.read(spark), *MESSAGE_ID_COLUMNS)
        )
        with ScratchSpace(spark) as scratch:
            repair = _BULK_REPAIR_HANDLERS[self.apply]
            self.target.overwrite(
                repair(dead_letters, self.table.read(), self.table.spec, scratch)
            )


@dataclass(frozen=True, kw_only=True)
class RotateKey:
    """Re-encrypt ``table`` into ``target`` with a new passphrase; quarantine undecryptable rows."""

    table: KeyedTable
    target: KeyedTable
    rekey: Rekey
    quarantine: FolderLog
    run_name: str

    def __post_init__(self) -> None:
        _require_distinct_target(self.table, self.target)

    def run(self, spark: SparkSession) -> None:
        rotate_key(
            self.table.read(), self.target, self.rekey, self.quarantine, self.run_name
        )


def _require_distinct_target(table: KeyedTable, target: KeyedTable) -> None:
    if table.name == target.name:
        raise ValueError(
            "the target must be another table, or a rerun would apply this twice"
        )


def merge_daily(
    changes: DataFrame, table: KeyedTable, scratch: ScratchSpace
) -> DataFrame:
    """Merge changes in one commit per ``appended_at`` date, and return daily stats per partition.

    Each commit is idempotent and writes only to the affected partitions.
    """
    spec = table.spec
    if not spec.partition_columns or not set(spec.partition_columns) <= set(spec.key):
        raise ValueError(
            "a daily merge needs a table that is partitioned by key columns"
        )
    dated_changes = changes.selectExpr(
        "row_kind", "row", "position", "date(appended_at) AS load_day"
    )
    daily_changes = top_per_key(
        with_key_columns(dated_changes, spec),
        [*key_columns(spec), "load_day"],
        "position",
    )
    daily_changes = scratch.save(
        daily_changes.sortWithinPartitions("load_day"), days="collect_set(load_day)"
    )
    stats = scratch.save(
        _compute_daily_stats(table.read(), daily_changes.rows, spec)
    ).rows
    for day in sorted(daily_changes.figures["days"]):
        table.merge(daily_changes.rows.filter(f"load_day = DATE'{day}'"))
    return stats


def _compute_daily_stats(
    existing: DataFrame, daily_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compute all days in one pass: a key has its existing state, then at most one per day."""
    keys = key_columns(spec)
    partition_columns = [identifier(name) for name in spec.partition_columns]
    states = union_all(
        [
            pack_rows(existing, spec).selectExpr(*keys, "true AS present"),
            daily_changes.selectExpr(*keys, "row_kind != '-D' AS present", "load_day"),
        ]
    )
    was_present = f"lag(present, 1, false) OVER (PARTITION BY {', '.join(keys)} ORDER BY load_day)"
    cumulative_window = f"PARTITION BY {', '.join(partition_columns)} ORDER BY load_day"
    running_row_count = f"sum(inserted - deleted) OVER ({cumulative_window})"
    stats = (
        states.selectExpr(
            *aliased_key_columns(spec),
            "load_day",
            "present",
            f"{was_present} AS was_present",
        )
        .groupBy("load_day", *partition_columns)
        .agg(
            F.expr("count_if(present AND NOT was_present) AS inserted"),
            F.expr("count_if(present AND was_present) AS replaced"),
            F.expr("count_if(was_present AND NOT present) AS deleted"),
        )
    )
    return with_columns(stats, rows_after=running_row_count).filter(
        "load_day IS NOT NULL"
    )


def rekey_rows(df: DataFrame, spec: TableSpec, rekey: Rekey) -> DataFrame:
    """Re-encrypt the configured columns, adding the ``original`` row and a ``failures`` count."""
    column_by_field = {field: column for column, field in spec.members.items()}
    if unknown_fields := set(rekey.members) - set(column_by_field):
        raise ValueError(
            f"table {spec.name} has no column for the fields {sorted(unknown_fields)}"
        )
    rekey_exprs = {
        column_by_field[f]: rekey.value(literal(f), identifier(column_by_field[f]))
        for f in rekey.members
    }
    failure_exprs = (
        f"int(original.{c} IS NOT NULL AND {c} IS NULL)"
        for c in map(identifier, rekey_exprs)
    )
    return with_columns(
        with_columns(df, original="struct(*)", **rekey_exprs),
        failures=" + ".join(failure_exprs),
    )


def rotate_key(
    df: DataFrame,
    target: KeyedTable,
    rekey: Rekey,
    quarantine: FolderLog,
    run_name: str,
) -> None:
    """Re-encrypt ``df`` with a new passphrase and overwrite ``target`` with the result.

    Values that fail to decrypt become null, and their original rows are written to ``quarantine``.
    ``df`` must not be read from the target: leaving the source table unmodified ensures that a
    rerun cannot encrypt twice. The target may include a ``failures`` column to record the number
    of failed values per row.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        rotated = rekey_rows(
            repartition_if_small(df, *target.spec.key), target.spec, rekey
        )
        rotated = scratch.save(
            with_columns(rotated, original="IF(failures > 0, original, NULL)")
        ).rows
        failed_rows = rotated.filter("failures > 0").select("original.*")
        run_concurrently(
            df.sparkSession,
            [
                partial(quarantine.append, failed_rows, run_name),
                partial(target.overwrite, rotated),
            ],
        )
