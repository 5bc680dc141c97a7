"""Message log sources: Kafka topics and logs stored as Parquet files."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession

from lakeward.folders import Folder
from lakeward.functions.sql import any_of, from_micros, literal, literals
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS, POSITION_HEADER
from lakeward.operators.frames import with_columns, repartition_if_small
from lakeward.operators.offsets import PARTITION_COLUMNS, StartPosition, start_offsets
from lakeward.operators.skew import get_broadcast_row_limit

MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint,"
    " appended_at timestamp_ntz, msg_key string, payload string"
)
# Maximum number of start offsets to push down as a scan filter. Larger sets use a join.
MAX_PUSHED_OFFSETS = 1000


@dataclass(frozen=True)
class StoredLog:
    """A Parquet-backed message log to which a producer adds files as messages arrive.

    Attributes:
        path: A Parquet file, or a directory of Parquet files, matching ``MESSAGE_SCHEMA``.
        topics: Topics to read. If empty, all topics are read.
        partition: Single partition to read. If None, all partitions are read, including new ones.
        start: Start position in each partition.
        files_per_batch: Maximum files per batch. By default, a backlog is read as one batch.
            Order-dependent jobs create the same number of batches but split by arrival time.
    """

    path: str
    topics: Sequence[str] = ()
    partition: int | None = None
    start: StartPosition = StartPosition()
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages from the start position onward."""
        messages_df = self._present(spark)
        if self.start.mode in ("earliest", "offsets"):
            return self._from_fixed_start(messages_df)
        return _filter_from_offsets(
            messages_df, start_offsets(messages_df, [self.start])
        )

    def stream(
        self, spark: SparkSession, checkpoint: Folder, *extra_exprs: str
    ) -> DataFrame:
        """Stream messages. Start offsets are resolved once and persisted in ``checkpoint``."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self._layout(spark))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages_df = self._assigned(
            reader.parquet(_to_stream_path(Folder(spark, self.path))), *extra_exprs
        )
        if self.start.mode in ("earliest", "offsets"):
            return self._from_fixed_start(messages_df)

        def save_offsets(output_dir: Folder) -> None:
            output_dir.save(start_offsets(self._present(spark), [self.start]))

        return _filter_from_offsets(
            messages_df, checkpoint.publish_once("start", save_offsets).saved().rows
        )

    def uncut_stream(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        """Stream all new files at once with a ``file`` column, for jobs with custom batching."""
        unthrottled_log = replace(self, files_per_batch=None)
        return unthrottled_log.stream(spark, checkpoint, "_metadata.file_path AS file")

    def batches_for(self, file_count: int) -> int:
        return -(-file_count // self.files_per_batch) if self.files_per_batch else 1

    def parallel_stream(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        """Like ``stream``, but repartition if the log is too small to use all cores."""
        return repartition_if_small(
            self.stream(spark, checkpoint),
            *MESSAGE_ID_COLUMNS,
            like=self._present(spark),
        )

    def _present(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(MESSAGE_SCHEMA).options(**self._layout(spark))
        return self._assigned(reader.parquet(self.path))

    def _layout(self, spark: SparkSession) -> dict[str, bool]:
        """Enable recursive lookup unless there are partition directories like ``topic=orders``."""
        return {"recursiveFileLookup": not Folder(spark, self.path).has("*=*")}

    def _assigned(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        df = df.selectExpr(
            *MESSAGE_ID_COLUMNS, "appended_at", "msg_key", "payload", *extra_exprs
        )
        if self.topics:
            df = df.filter(f"topic IN ({literals(self.topics)})")
        if self.partition is not None:
            df = df.filter(f"partition_id = {self.partition:d}")
        return df

    def _from_fixed_start(self, df: DataFrame) -> DataFrame:
        if self.start.mode == "offsets":
            return df.filter(f"msg_offset >= {self.start.offset:d}")
        return df


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka source. Requires Spark's Kafka connector on the classpath.

    The ``offsets`` and ``committedoffsets`` start modes require a single assigned partition,
    because the connector needs an offset for every partition it reads.

    With ``source_positions`` enabled, records published by a ``KafkaLog`` inherit the position of
    their original message. Disable it to track progress using this topic's own offsets.
    """

    servers: str
    topics: Sequence[str]
    partition: int | None = None
    start: StartPosition = StartPosition()
    source_positions: bool = True
    connector_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.topics:
            raise ValueError("name at least one Kafka topic")
        if (
            self.start.mode in ("offsets", "committedoffsets")
            and self.partition is None
        ):
            raise ValueError(f"start mode {self.start.mode} needs a partition")

    def options(self, spark: SparkSession) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers, "includeHeaders": "true"}
        if self.partition is None:
            options["subscribe"] = ",".join(self.topics)
        else:
            options["assign"] = json.dumps(
                {topic: [self.partition] for topic in self.topics}
            )
        options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
        return {**options, **self._start_options(spark), **self.connector_options}

    def stream(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        records_df = (
            spark.readStream.format("kafka").options(**self.options(spark)).load()
        )
        return from_kafka(
            records_df if self.source_positions else records_df.drop("headers")
        )

    parallel_stream = stream

    def uncut_stream(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        return with_columns(self.stream(spark, checkpoint), file="string(NULL)")

    def batches_for(self, file_count: int) -> int:
        return 1

    def _start_options(self, spark: SparkSession) -> dict[str, str]:
        start = self.start
        if start.mode == "timestamp":
            start_time = start.timestamp.replace(tzinfo=start.timestamp.tzinfo or UTC)
            return {
                "startingTimestamp": str(int(start_time.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if start.mode in ("earliest", "latest"):
            return {"startingOffsets": start.mode}
        offsets = {
            topic: {str(self.partition): self._offset(spark, topic)}
            for topic in self.topics
        }
        return {"startingOffsets": json.dumps(offsets)}

    def _offset(self, spark: SparkSession, topic: str) -> int:
        if self.start.mode == "offsets":
            return self.start.offset
        partition_filter = (
            f"topic = {literal(topic)} AND partition_id = {self.partition:d}"
        )
        commit = self.start.committed_offsets(spark).filter(partition_filter).first()
        earliest_offset = -2
        return commit.committed_offset if commit else earliest_offset


MessageSource = StoredLog | KafkaTopics


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    position = "array(unix_micros(timestamp), partition, offset)"
    if "headers" in records_df.columns:
        header = f"get(headers.value, int(array_position(headers.key, '{POSITION_HEADER}')) - 1)"
        position = f"nvl(from_json(string({header}), 'array<bigint>'), {position})"
    return with_columns(records_df, position=position).selectExpr(
        "topic",
        "position[1] AS partition_id",
        "position[2] AS msg_offset",
        f"{from_micros('position[0]')} AS appended_at",
        "string(key) AS msg_key",
        "string(value) AS payload",
    )


def _filter_from_offsets(df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Drop messages before their partition's start offset.

    Partitions without a start offset were added later and are read in full.
    """
    offsets_df = offsets_df.select(*PARTITION_COLUMNS, "start_offset")
    offset_rows = offsets_df.take(MAX_PUSHED_OFFSETS + 1)
    if len(offset_rows) <= MAX_PUSHED_OFFSETS:
        before_start = "topic = {} AND partition_id = {:d} AND msg_offset < {:d}".format
        return df.filter(
            f"NOT {any_of(before_start(literal(t), p, o) for t, p, o in offset_rows)}"
        )
    if offsets_df.count() <= get_broadcast_row_limit(offsets_df):
        offsets_df = offsets_df.hint("broadcast")
    joined_df = df.join(offsets_df, PARTITION_COLUMNS, "left")
    return joined_df.filter("nvl(msg_offset >= start_offset, true)").select(*df.columns)


def _to_stream_path(log: Folder) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    return re.sub(r"[^/]+$", r"{\g<0>}", log.path) if log.is_file() else log.path
