"""Sink for an existing keyed catalog table, identified by name."""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import field, identifier, literal, literals
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.merge import (
    Edits,
    edits_to_changes,
    latest_changes,
    filter_valid_edits,
)
from lakeward.operators.skew import broadcast_if_small
from lakeward.spec import TableSpec

# For plain file tables, the catalog drops NOT NULL constraints and lists partition columns last.
# These table properties record the required columns and the original column order.
REQUIRED_PROPERTY = "lakeward.required"
ORDER_PROPERTY = "lakeward.columns"
PLAIN_FORMATS = ("parquet", "orc", "avro", "json", "csv")


class CatalogTable:
    """A catalog table updated with ``MERGE INTO`` where supported, as in Iceberg and Delta.

    For plain file formats, the affected partitions are overwritten instead, which is not atomic.
    Source positions are not stored in either case, so changes are ordered only within a batch and
    a later batch always takes precedence.

    Attributes:
        spec: Defaults to the catalog schema, with image fields named exactly like its columns and
            the key derived from its required and partition columns.
        write_tasks: Number of write tasks. Rows are hash-partitioned across them by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec | None = None,
        write_tasks: int | None = None,
    ):
        if not spark.catalog.tableExists(name):
            raise ValueError(f"there is no table {name} in the catalog")
        self.spark = spark
        self.name = name
        self.write_tasks = write_tasks
        self.turn = threading.RLock()
        self.spec = spec or _read_catalog_spec(spark, name)
        self._details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        self._is_plain = self._details.get("Provider", "").lower() in PLAIN_FORMATS

    def parts(self) -> None:
        """Return ``None``, since the catalog does not report whether a table has changed."""

    def read(self, stamps: bool = False) -> DataFrame:
        """Read the current rows. With ``stamps``, add a ``_stamp`` hash for change detection."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name).select(*map(identifier, self.spec.columns))
        if self._is_plain:
            # Empty partition values are read back as null. Keys are never null, so restore ''.
            partition_keys = (
                name for name in self.spec.partition_columns if name in self.spec.key
            )
            string_keys = (
                name
                for name in partition_keys
                if self.spec.schema[name].dataType == StringType()
            )
            rows = with_columns(
                rows, **{name: f"nvl({identifier(name)}, '')" for name in string_keys}
            )
        return (
            with_columns(rows, _stamp="xxhash64(string(struct(*)))") if stamps else rows
        )

    def merge(self, changes: DataFrame, from_dump: bool = False) -> None:
        latest = latest_changes(changes, self.spec).select("row_kind", "row")
        if self._is_plain:
            self._overwrite_partitions(latest)
            return
        session = changes.sparkSession
        view = f"lakeward_changes_{uuid.uuid4().hex}"
        self._by_key(latest, "row.").createTempView(view)
        try:
            session.sql(self.merge_statement(view))
        finally:
            session.catalog.dropTempView(view)

    def amend(self, edits: Edits) -> None:
        """Apply repairs, skipping any that conflict with a concurrent change."""
        with self.turn, ScratchSpace(self.spark) as scratch:
            valid = filter_valid_edits(
                edits.rows, self.read(stamps=True), self.spec, scratch
            )
            self.merge(
                with_columns(
                    edits_to_changes(valid, self.spec), position="row_kind != '-D'"
                )
            )

    def overwrite(self, rows: DataFrame) -> None:
        self._in_catalog_order(rows).write.insertInto(self.name, overwrite=True)

    def compact(self, force: bool = False) -> None:
        """No-op: the table format handles its own maintenance."""

    def merge_statement(self, view: str) -> str:
        values = {
            identifier(name): field("source.row", name) for name in self.spec.columns
        }
        key_conditions = (
            f"target.{name} = {values[name]}" for name in map(identifier, self.spec.key)
        )
        assignments = (f"target.{name} = {value}" for name, value in values.items())
        return (
            f"MERGE INTO {self.name} AS target USING {view} AS source ON {' AND '.join(key_conditions)}"
            " WHEN MATCHED AND source.row_kind = '-D' THEN DELETE"
            f" WHEN MATCHED THEN UPDATE SET {', '.join(assignments)}"
            " WHEN NOT MATCHED AND source.row_kind != '-D'"
            f" THEN INSERT ({', '.join(values)}) VALUES ({', '.join(values.values())})"
        )

    def _overwrite_partitions(self, latest: DataFrame) -> None:
        """Rewrite the partitions that contain or will contain a changed key."""
        key = list(self.spec.key)
        partition_columns = list(map(identifier, self.spec.partition_columns))
        partition_expr = f"to_json(array({', '.join(f'string({column})' for column in partition_columns)}))"
        with self.turn, ScratchSpace(self.spark) as scratch:
            changes = scratch.save(
                with_columns(latest.select("row_kind", "row.*"), _place=partition_expr)
            )
            stored = with_columns(self.read(), _place=partition_expr)
            upserts = changes.rows.filter("row_kind != '-D'").drop("row_kind")
            superseded = stored.join(broadcast_if_small(changes), key, "left_semi")
            affected_partitions = (
                union_all([upserts, superseded]).select("_place").distinct().collect()
            )
            if not (affected_partitions := {row[0] for row in affected_partitions}):
                return
            unchanged = stored.filter(f"_place IN ({literals(affected_partitions)})")
            unchanged = unchanged.join(broadcast_if_small(changes), key, "left_anti")
            staging_dir = scratch.new_folder()
            staged = staging_dir.save(
                unchanged.unionByName(upserts), places="collect_set(_place)"
            )

            rows = (
                self._overwriting_session()
                .read.schema(staged.rows.schema)
                .parquet(staging_dir.path)
            )
            name = ".".join(
                identifier(self._details[part]) for part in ("Database", "Table")
            )
            self._in_catalog_order(rows).write.insertInto(name, overwrite=True)
            for empty_partition in (
                affected_partitions - set(staged.figures["places"])
                if partition_columns
                else ()
            ):
                values = (
                    literal(value) if value else "NULL"
                    for value in json.loads(empty_partition)
                )
                partition_spec = ", ".join(
                    map("{} = {}".format, partition_columns, values)
                )
                self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({partition_spec})")
            self.spark.catalog.refreshTable(name)

    def _overwriting_session(self) -> SparkSession:
        """Create a separate session with dynamic partition overwrite enabled.

        The mode can only be set per session here, and the caller's session must not be modified.
        """
        session = self.spark.newSession()
        timezone_key = "spark.sql.session.timeZone"
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        session.conf.set(timezone_key, self.spark.conf.get(timezone_key))
        return session

    def _in_catalog_order(self, rows: DataFrame) -> DataFrame:
        return self._by_key(
            rows.select(*map(identifier, self.spark.table(self.name).columns))
        )

    def _by_key(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        if not self.write_tasks:
            return rows
        return rows.repartition(
            self.write_tasks, *(prefix + identifier(k) for k in self.spec.key)
        )


def _read_catalog_spec(spark: SparkSession, name: str) -> TableSpec:
    schema = spark.table(name).schema
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    required, column_order = (
        [
            column.strip()
            for column in properties.get(key, "").split(",")
            if column.strip()
        ]
        for key in (REQUIRED_PROPERTY, ORDER_PROPERTY)
    )
    if unknown := set(required + column_order) - set(schema.names):
        raise ValueError(
            f"the properties of {name} name unknown columns: {sorted(unknown)}"
        )
    fields = [
        StructField(
            column.name,
            column.dataType,
            column.nullable and column.name not in required,
        )
        for column in map(
            schema.__getitem__, dict.fromkeys(column_order + schema.names)
        )
    ]
    partition_columns = [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]
    return TableSpec(
        name, StructType(fields), partition_columns, upper_case_members=False
    )
