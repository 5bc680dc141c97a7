"""A keyed table in plain Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from lakeward.folders import Folder, ScratchSpace
from lakeward.functions.sql import any_of, field, identifier, literal
from lakeward.operators.frames import (
    MIN_SPLIT_BYTES,
    cores,
    with_columns,
    is_small,
    top_per_key,
)
from lakeward.operators.merge import (
    Edits,
    edits_to_changes,
    latest_changes,
    filter_valid_edits,
)
from lakeward.sinks.catalog import CatalogTable
from lakeward.spec import TableSpec

# Compact once pending changes reach this fraction of the base size or this many directories.
FOLD_SHARE, MAX_PENDING = 0.25, 200

_STAMP_TYPE = "struct<is_change: boolean, position: array<bigint>, revision: bigint>"
_DEFINITION_FILE = "_table.json"
_TABLE_LOCKS: dict[str, threading.RLock] = {}


class ParquetTable:
    """A merge-on-read table: base files plus appended changes, compacted into a new base.

    For each key, the record with the highest ``_stamp`` is current: snapshot rows rank below
    changes, then records are ordered by source position. Batches can therefore be split
    arbitrarily, arrive out of order or be replayed, provided all jobs use the same kind of position.

    ``spark.read.parquet`` on the table directory returns the rows as of the last compaction.
    Compaction moves superseded files to ``_retired``, where a retention job may delete them; as
    with any Parquet overwrite, in-flight reads must then be restarted. A per-table lock serializes
    jobs within one application.

    Attributes:
        write_tasks: Number of write tasks. Rows are hash-partitioned across them by key.
        fold_share: Size of pending changes, as a fraction of the base, that triggers compaction.
            With 0, every batch is compacted and plain Parquet reads are always up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write_tasks: int | None = None,
        fold_share: float = FOLD_SHARE,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.write_tasks = write_tasks
        self.fold_share = fold_share
        self.name = self.folder.path
        self.turn = _TABLE_LOCKS.setdefault(self.name, threading.RLock())
        if not self.exists(spark, path):
            raise ValueError(f"there is no table at {path}")
        definition = json.loads((self.folder / _DEFINITION_FILE).read_text())
        self._initial = definition.pop("initial")
        self.spec = TableSpec.from_json(definition)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return (Folder(spark, path) / _DEFINITION_FILE).exists()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: str | None = None,
        **options,
    ) -> ParquetTable:
        """Create a table, either empty or seeded from the Parquet data at ``initial``.

        The seed data is never modified. An unpartitioned table reads it in place until compaction.
        """
        folder = Folder(spark, path)
        copy_initial = bool(initial and spec.partition_columns)
        if folder.names() or not _write_table_definition(
            folder, spec, None if copy_initial else initial
        ):
            raise ValueError(
                f"cannot create a table at {path}: the folder is not empty"
            )
        table = cls(spark, path, **options)
        if copy_initial:
            table.overwrite(spark.read.schema(spec.row_type).parquet(initial))
        return table

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, spec: TableSpec
    ) -> ParquetTable:
        return (
            cls(spark, path)
            if cls.exists(spark, path)
            else cls.create(spark, path, spec)
        )

    def add_column(self, name: str, data_type: DataType) -> None:
        """Append a nullable column to the schema if it is missing, without rewriting any data."""
        if name not in self.spec.columns:
            schema = StructType([*self.spec.schema, StructField(name, data_type)])
            self.spec = replace(self.spec, schema=schema)
            _write_table_definition(self.folder, self.spec, self._initial, anew=True)
        elif self.spec.schema[name].dataType != data_type:
            raise ValueError(
                f"table {self.spec.name} has a column {name} of another type"
            )

    def parts(self) -> list[str]:
        """List the active data directories. An unchanged list means the rows are unchanged."""
        return [*self._bases()[-1:], *self._pending()]

    def read(self, stamps: bool = False) -> DataFrame:
        """Read the current rows. With ``stamps``, include ``_stamp`` (null for unmodified rows)."""
        rows = self._records(self._pending()).filter("NOT _deleted")
        return rows.drop("_deleted") if stamps else rows.drop("_deleted", "_stamp")

    def merge(self, changes: DataFrame, from_dump: bool = False) -> None:
        """Append the latest change for each key without reading the table."""
        stamp = f"CAST(struct({not from_dump}, position, 0) AS {_STAMP_TYPE})"
        latest = latest_changes(
            changes.select("row_kind", "row", "position"), self.spec
        )
        self._append(self._as_records(with_columns(latest, _stamp=stamp)))

    def amend(self, edits: Edits) -> None:
        """Append each repair as the next revision of the record it replaces, so newer changes win.

        If the table has changed since the repairs were computed, conflicting ones are discarded.
        """
        key = list(self.spec.key)
        with self.turn, ScratchSpace(self.spark) as scratch:
            rows = edits.rows
            if edits.seen != self.parts():
                rows = filter_valid_edits(
                    rows, self.read(stamps=True), self.spec, scratch
                )
            records = self._as_records(edits_to_changes(rows, self.spec))
            if edits.moves:
                existing = self._records(self._pending()).join(
                    records, key, "left_semi"
                )
                existing = existing.selectExpr(
                    *map(identifier, key), "_stamp AS _replaced"
                )
                records = top_per_key(
                    records, list(map(identifier, key)), "NOT _deleted"
                )
                records = records.join(existing, key, "left")
                records = with_columns(records, _stamp="greatest(_stamp, _replaced)")
            next_stamp = "struct(true, IF(_stamp.is_change, _stamp.position, NULL), {})"
            next_stamp = next_stamp.format("nvl(_stamp.revision, 0) + 1")
            self._append(
                with_columns(records, _stamp=f"CAST({next_stamp} AS {_STAMP_TYPE})")
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows at once."""
        with self.turn:
            records = with_columns(
                rows, _stamp=f"CAST(NULL AS {_STAMP_TYPE})", _deleted="false"
            )
            self._replace_base(records, self._pending())

    def compact(self, force: bool = False) -> None:
        """Compact pending changes into the base if a threshold is reached or ``force`` is set."""
        with self.turn:
            pending = self._pending()
            if pending and (
                force or len(pending) >= MAX_PENDING or self._has_outgrown_base()
            ):
                self._replace_base(self._records(pending), pending)

    def _has_outgrown_base(self) -> bool:
        bases = [self.folder / name for name in self._bases()]
        base = (
            bases[-1] if bases else self._initial and Folder(self.spark, self._initial)
        )
        base_bytes = max(base.size() if base else 0, MIN_SPLIT_BYTES)
        return (self.folder / "_pending").size() >= self.fold_share * base_bytes

    def _bases(self) -> list[str]:
        return self.folder.names()

    def _pending(self) -> list[str]:
        return [f"_pending/{name}" for name in (self.folder / "_pending").names()]

    def _records(self, pending: Sequence[str]) -> DataFrame:
        """Return one row or tombstone per key. Small change sets avoid shuffling the base."""
        base, key = self._base(), list(self.spec.key)
        if not pending:
            return base
        changes = self._scan(
            self.folder / "_pending", *(self.folder / name for name in pending)
        )
        matched_base = base.filter("_stamp IS NOT NULL").join(changes, key, "left_semi")
        latest = changes
        if len(pending) > 1:
            latest = top_per_key(changes, list(map(identifier, key)), "_stamp")
        return self._unbeaten(base, changes, ">=").unionByName(
            self._unbeaten(latest, matched_base, ">")
        )

    def _unbeaten(
        self, records: DataFrame, other_records: DataFrame, comparison: str
    ) -> DataFrame:
        key_conditions = (
            f"own.{name} = rival.{name}" for name in map(identifier, self.spec.key)
        )
        is_superseded = f"(own._stamp IS NULL OR rival._stamp {comparison} own._stamp)"
        join_condition = F.expr(" AND ".join([*key_conditions, is_superseded]))
        return records.alias("own").join(
            other_records.alias("rival"), join_condition, "left_anti"
        )

    def _base(self) -> DataFrame:
        if bases := self._bases():
            base = self.folder / bases[-1]
            rows = self._scan(base)
            tombstone_dir = base / "_deleted/keys"
            if not tombstone_dir.exists():
                return rows
            return rows.unionByName(
                with_columns(self._scan(tombstone_dir), _deleted="true")
            )
        rows = self.spark.read.schema(self.spec.row_type).parquet(
            *filter(None, [self._initial])
        )
        rows = rows if self._initial else rows.filter("false")
        return with_columns(
            rows, _stamp=f"CAST(NULL AS {_STAMP_TYPE})", _deleted="false"
        )

    def _scan(self, root: Folder, *subdirs: Folder) -> DataFrame:
        string_partitions = self._text_partitions()
        metadata_ddl = (
            f"_stamp {_STAMP_TYPE}, _deleted boolean, _unnamed map<string, string>"
        )
        schema = StructType([*self.spec.row_type, *StructType.fromDDL(metadata_ddl)])
        reader = self.spark.read.schema(schema).option("basePath", root.path)
        records = reader.parquet(*(folder.path for folder in subdirs or [root]))
        if string_partitions:
            # The two sides of the union read disjoint partitions, preserving partition pruning.
            is_null_partition = any_of(
                f"{identifier(name)} IS NULL" for name in string_partitions
            )
            original_values = {
                name: f"nvl({identifier(name)}, {field('_unnamed', name)})"
                for name in string_partitions
            }
            restored = with_columns(
                records.filter(is_null_partition), **original_values
            )
            records = records.filter(f"NOT {is_null_partition}").unionByName(restored)
        columns = map(identifier, self.spec.columns)
        return records.selectExpr(*columns, "_stamp", "_deleted IS TRUE AS _deleted")

    def _text_partitions(self) -> list[str]:
        types = {
            name: self.spec.schema[name].dataType
            for name in self.spec.partition_columns
        }
        return [name for name, data_type in types.items() if data_type == StringType()]

    def _as_records(self, changes: DataFrame) -> DataFrame:
        """Convert changes to storage records.

        Tombstones keep only the key, so the next compaction drops the deleted values.
        """
        values = {
            name: field(
                "row" if name in self.spec.key else "IF(row_kind = '-D', NULL, row)",
                name,
            )
            for name in self.spec.columns
        }
        select_exprs = (
            f"{value} AS {identifier(name)}" for name, value in values.items()
        )
        return changes.selectExpr(
            *select_exprs, "_stamp", "row_kind = '-D' AS _deleted"
        )

    def _append(self, records: DataFrame) -> None:
        with self.folder.staging() as staging_dir:
            self._write(records, staging_dir)
            with self.turn:
                staging_dir.move_to(
                    self.folder / f"_pending/lakeward_batch=b{uuid.uuid4().hex}"
                )

    def _replace_base(self, records: DataFrame, pending: Sequence[str]) -> None:
        """Write a new base and move the superseded directories to ``_retired``.

        A crash between moves is safe: the latest base is used and reapplying changes is idempotent.
        """
        bases = self._bases()
        version = int(bases[-1].partition("=")[2]) + 1 if bases else 0
        with self.folder.staging() as staging_dir:
            self._write(records, staging_dir, "_deleted")
            data_dir = staging_dir / "_deleted=false"
            tombstone_dir = staging_dir / "_deleted=true"
            data_dir.create()
            if tombstone_dir.exists():
                tombstone_dir.move_to(data_dir / "_deleted/keys")
            if not data_dir.move_to(self.folder / f"fold={version:08d}"):
                raise RuntimeError(
                    f"another application has just folded {self.folder.path}"
                )
        for name in (*pending, *bases):
            (self.folder / name).move_to(self.folder / f"_retired/{name}")

    def _write(self, records: DataFrame, folder: Folder, *split_by: str) -> None:
        records = records.select(
            *map(identifier, self.spec.columns), "_stamp", "_deleted"
        )
        partition_columns = self.spec.partition_columns
        if self.write_tasks:
            records = records.repartition(
                self.write_tasks, *map(identifier, self.spec.key)
            )
        elif partition_columns and is_small(records):
            records = records.repartition(
                cores(records), *map(identifier, partition_columns)
            )
        elif partition_columns:
            records = records.hint("rebalance", *partition_columns)
        records = _sanitize_partition_values(records, self._text_partitions())
        records.write.partitionBy(*split_by, *partition_columns).parquet(folder.path)


def _sanitize_partition_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the rare values unusable as directory names to ``_unnamed``, in the null partition."""
    if not columns:
        return records
    is_invalid = (
        "({0} IN ('', '__HIVE_DEFAULT_PARTITION__') OR octet_length({0}) > 64)".format
    )
    values = {name: identifier(name) for name in columns}
    map_entries = ", ".join(
        f"{literal(name)}, {value}" for name, value in values.items()
    )
    return with_columns(
        records,
        _unnamed=f"IF({any_of(map(is_invalid, values.values()))}, map({map_entries}), NULL)",
        **{
            name: f"IF({is_invalid(value)}, NULL, {value})"
            for name, value in values.items()
        },
    )


def _write_table_definition(
    folder: Folder, spec: TableSpec, initial: str | None, anew: bool = False
) -> bool:
    with folder.staging() as staging_file:
        staging_file.write_text(json.dumps({**spec.to_json(), "initial": initial}))
        return staging_file.move_to(folder / _DEFINITION_FILE, overwrite=anew)


KeyedTable = ParquetTable | CatalogTable
