"""Table specs, change feeds and a per-run workspace for the customer lake's three tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakeward.folders import Folder, ScratchSpace, create_shared_folder
from lakeward.functions.cipher import FieldCipher, Rekey
from lakeward.functions.sql import literal
from lakeward.operators.changelog import IS_EFFECTIVE, Feed, validate_changes
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS, parse_envelopes
from lakeward.operators.frames import repartition_if_small
from lakeward.operators.repair.lookup import parse_dead_letters
from lakeward.sinks.logs import FolderLog
from lakeward.sinks.tables import ParquetTable
from lakeward.sources.dumps import StoredDumps
from lakeward.sources.logs import StoredLog
from lakeward.spec import TableSpec
from lakeward.streaming.ingest import IngestJob, Route

Job = TypeVar("Job", bound=IngestJob)

CUST_INFO = TableSpec(
    "cust_info",
    StructType()
    .add("cust_id", LongType(), nullable=False)
    .add("cust_name", StringType())
    .add("id_type", StringType())
    .add("id_iccid", StringType())
    .add("cust_level", IntegerType())
    .add("balance", DecimalType(12, 2))
    .add("is_active", BooleanType())
    .add("update_time", TimestampNTZType())
    .add("birth_date", DateType())
    .add("cust_address", StringType())
    .add("id_address", StringType())
    .add("create_note", StringType()),
)
CUST_CONTACTS = TableSpec(
    "cust_contacts",
    StructType()
    .add("cust_id", LongType(), nullable=False)
    .add("contact_seq", LongType(), nullable=False)
    .add("region_code", StringType())
    .add("contact_type", StringType())
    .add("contact_name", StringType())
    .add("contact_value", StringType())
    .add("verified_at", TimestampNTZType()),
    partition_by=["region_code"],
)
CUST_DEVICES = TableSpec(
    "cust_devices",
    StructType()
    .add("device_id", LongType(), nullable=False)
    .add("cust_id", LongType())
    .add("device_uuid", StringType())
    .add("model_name", StringType())
    .add("signal_db", FloatType())
    .add("usage_gb", DoubleType())
    .add("last_seen", TimestampNTZType())
    .add("quiet_from", StringType())
    .add("cert_bytes", BinaryType())
    .add("bands", ArrayType(IntegerType()))
    .add(
        "site",
        StructType().add("cell", "string").add("lat", "double").add("lon", "double"),
    ),
    formats={"device_uuid": "uuid", "quiet_from": "time"},
)

# Demo passphrases only. Supply real ones through environment variables; see the README.
CONTACT_FIELDS = "CONTACT_NAME;CONTACT_VALUE"
FEED_CIPHER = FieldCipher("demo-feed-key-01", CONTACT_FIELDS)
LAKE_CIPHER = FieldCipher("demo-lake-key-02", CONTACT_FIELDS)
NEXT_CIPHER = FieldCipher("demo-next-key-03", CONTACT_FIELDS)

CUSTOMERS = Feed("cust_info", CUST_INFO)
CONTACTS = Feed("cust_contacts", CUST_CONTACTS, Rekey(FEED_CIPHER, LAKE_CIPHER))
DEVICES = Feed("cust_devices", CUST_DEVICES)
FEEDS = (CUSTOMERS, CONTACTS, DEVICES)


def flat_device_columns(prefix: str = "") -> list[str]:
    """Return device select expressions that hex-encode the certificate and flatten ``site``."""
    overrides = {
        "cert_bytes": [f"hex({prefix}cert_bytes) AS cert_hex"],
        "site": [
            f"{prefix}site.{field} AS site_{field}" for field in ("cell", "lat", "lon")
        ],
    }
    return [
        sql
        for name in CUST_DEVICES.columns
        for sql in overrides.get(name, [prefix + name])
    ]


class Lake:
    """Access to the input tables in ``folder`` and a new workspace for one run's output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def scratch(self) -> ScratchSpace:
        return ScratchSpace(self.spark)

    @cached_property
    def workspace(self) -> Folder:
        return create_shared_folder(self.spark, "run")

    def input(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def output(self, name: str) -> str:
        return f"{self.workspace.path}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.input(name))

    def stored(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.row_type).parquet(self.input(spec.name))

    def change_feed(self, *feeds: Feed, **options: Any) -> StoredLog:
        """Return a source for the topics of ``feeds``, or for all topics if none are given."""
        return StoredLog(
            self.input("change_feed"), [feed.topic for feed in feeds], **options
        )

    def error_feed(self) -> StoredLog:
        return StoredLog(self.input("error_feed"))

    def messages(self, *feeds: Feed) -> DataFrame:
        return self.change_feed(*feeds).read(self.spark)

    def payloads(self, *feeds: Feed) -> DataFrame:
        """Read the messages, repartitioning small inputs to parallelize parsing."""
        return repartition_if_small(self.messages(*feeds), *MESSAGE_ID_COLUMNS)

    def parsed(self, *feeds: Feed) -> DataFrame:
        return parse_envelopes(self.payloads(*feeds))

    def changelog(self, feed: Feed, **options: Any) -> DataFrame:
        return validate_changes(self.parsed(feed), feed, **options)

    def changes(self, feed: Feed, **options: Any) -> DataFrame:
        return self.changelog(feed, **options).filter(IS_EFFECTIVE)

    def letters(self) -> DataFrame:
        return parse_dead_letters(
            repartition_if_small(
                self.error_feed().read(self.spark), *MESSAGE_ID_COLUMNS
            )
        )

    def dump_runs(self, spec: TableSpec) -> list[Row]:
        """Collect a table's dump runs, earliest first. Each table has only a few."""
        runs = (
            self.read("dump_runs")
            .filter(f"target_table = {literal(spec.name)}")
            .collect()
        )
        return sorted(runs, key=lambda run: (run.dumped_at, run.dump_id))

    def dumps(self, runs: Sequence[Row]) -> StoredDumps:
        return StoredDumps(
            self.input("dump_lines"), {run.dump_id: run.field_list for run in runs}
        )

    def log(self, name: str, topic: str | None = None) -> FolderLog:
        return FolderLog(self.output(name), topic)

    def new_table(
        self, spec: TableSpec, empty: bool = False, **options: Any
    ) -> ParquetTable:
        """Create a table in the workspace, seeded from the input table unless ``empty`` is set."""
        initial_path = None if empty else self.input(spec.name)
        return ParquetTable.create(
            self.spark, self.output(spec.name), spec, initial_path, **options
        )

    def written(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Commit ``df`` as a table with the key and partitioning of ``spec``, and read it back.

        Call this last in a run: it deletes the scratch tables that ``df`` depends on.
        """
        table = self.new_table(replace(spec, schema=df.schema), empty=True)
        with self.scratch:
            table.overwrite(df)
        return table.read()

    def finished(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the workspace, then delete the scratch tables it depends on."""
        with self.scratch:
            return (self.workspace / "result").save(df).rows

    def ingest_job(
        self, *feeds: Feed, kind: type[Job] = IngestJob, **options: Any
    ) -> Job:
        """Build a job to ingest ``feeds`` into new tables, with logs and checkpoint in the workspace."""
        if "routes" not in options:
            options["routes"] = [
                Route(f.topic, self.new_table(f.spec), f.rekey) for f in feeds
            ]
        options.setdefault("source", self.change_feed(*feeds))
        options.setdefault("dead_letters", self.log("dead_letters"))
        return kind(checkpoint=self.output("ingest_checkpoint"), **options)
