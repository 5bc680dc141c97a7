"""Append-only sinks for dead letters, escalations, forwarded messages and audit logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeward.folders import Folder
from lakeward.functions.sql import literal, named_struct
from lakeward.operators.envelopes import ARRIVAL_ORDER, POSITION_HEADER
from lakeward.operators.frames import with_columns


@dataclass(frozen=True)
class FolderLog:
    """A log that writes each batch to its own Parquet subdirectory, atomically and idempotently.

    A message log can be streamed as a ``StoredLog``. If ``topic`` is set, every row is tagged with
    ``topic`` and ``partition`` in the ``out_topic`` and ``out_partition`` columns.
    """

    path: str
    topic: str | None = None
    partition: int = 0

    def open(self, spark: SparkSession) -> None:
        """Create the directory so a streaming reader can start before the first batch."""
        Folder(spark, self.path).create()

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Write the batch unless one with the same name already exists."""
        if self.topic:
            rows = with_columns(
                rows, out_topic=literal(self.topic), out_partition=f"{self.partition:d}"
            )
        folder = Folder(rows.sparkSession, self.path)
        folder.publish_once(
            batch_name, lambda staging_dir: rows.write.parquet(staging_dir.path)
        )

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read all batches. ``schema`` is required if the log may be empty."""
        if schema and not Folder(spark, self.path).names():
            return spark.createDataFrame([], schema)
        return spark.read.option("recursiveFileLookup", "true").parquet(self.path)


@dataclass(frozen=True)
class KafkaLog:
    """A sink for one Kafka topic partition. Messages have no key; retries may duplicate them.

    Tasks publish concurrently, so records within a batch may arrive out of order. Each record
    carries its source position in a header, which downstream jobs use for ordering.
    """

    servers: str
    topic: str
    partition: int = 0
    connector_options: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession) -> None:
        """No-op: the broker manages the topic."""

    def records(self, messages: DataFrame) -> DataFrame:
        header = {
            "key": literal(POSITION_HEADER),
            "value": f"binary(to_json({ARRIVAL_ORDER}))",
        }
        return messages.selectExpr(
            f"{literal(self.topic)} AS topic",
            f"{self.partition:d} AS partition",
            "payload AS value",
            f"array({named_struct(header)}) AS headers",
        )

    def append(self, rows: DataFrame, batch_name: str) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.connector_options}
        self.records(rows).write.format("kafka").options(**options).save()


MessageLog = FolderLog | KafkaLog
