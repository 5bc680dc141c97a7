"""Shared infrastructure for streaming jobs: checkpoints, triggers and idempotent micro-batches.

If a job stops before a batch is committed, Spark retries it with the same batch ID and input.
Every write is therefore idempotent. Logs skip batch names they already contain, tables skip
positions they have already applied, and any result that depends on state modified by the batch
itself is computed once and stored in the checkpoint.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeward.folders import Folder, ScratchSpace
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS
from lakeward.operators.frames import repartition_if_small
from lakeward.operators.skew import FEW_ROWS
from lakeward.sinks.tables import ParquetTable
from lakeward.sources.logs import MessageSource
from lakeward.spec import TableSpec

DEFAULT_INTERVAL_SECONDS = 10
CATCH_UP_INTERVAL_SECONDS = 0.1


class Journal:
    """Per-batch results stored in the checkpoint for use by retries and by the next batch."""

    def __init__(self, checkpoint: Folder):
        self._checkpoint = checkpoint
        self._made: list[tuple[str, int]] = []

    def entry(self, label: str, batch_id: int) -> Folder:
        return self._checkpoint / f"{label}/{batch_id}"

    def record(
        self, label: str, batch_id: int, write: Callable[[Folder], None]
    ) -> Folder:
        def write_entry(staging_dir: Folder) -> None:
            write(staging_dir)
            self._made.append((label, batch_id))

        return (self._checkpoint / label).publish_once(str(batch_id), write_entry)

    def forget_old(self) -> None:
        """Delete the entries created by this run, except the latest for each label."""
        latest_entries = dict(self._made).items()
        for entry_key in self._made:
            if entry_key not in latest_entries:
                self.entry(*entry_key).remove()
        self._made = list(latest_entries)


@dataclass(frozen=True)
class Batch:
    """A single micro-batch.

    Attributes:
        rows: The input rows.
        number: The batch ID, starting at 0 for each checkpoint.
        writer: The writer ID, unique to the checkpoint.
        journal: Storage for results that persist after the batch ends.
        scratch: Temporary tables that are removed when the batch ends.
        size: An upper bound on the row count, if known.
        reached: For ordered jobs, a SQL expression for the arrival-time watermark. No further
            neighbouring rows can arrive for rows before it.
    """

    rows: DataFrame
    number: int
    writer: str
    journal: Journal
    scratch: ScratchSpace
    size: int | None = None
    reached: str | None = None

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number:08d}"

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def payloads(self) -> DataFrame:
        """The batch's messages, repartitioned if needed to parallelize parsing."""
        is_small_batch = self.size is not None and self.size <= FEW_ROWS
        return (
            self.rows
            if is_small_batch
            else repartition_if_small(self.rows, *MESSAGE_ID_COLUMNS)
        )

    def record(self, label: str, write: Callable[[Folder], None]) -> Folder:
        """Create this batch's journal entry with ``write``, unless an earlier attempt did."""
        return self.journal.record(label, self.number, write)

    def remember(self, label: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and checkpoint a DataFrame once, reusing the saved result on retries."""
        return (
            self.record(label, lambda staging_dir: staging_dir.save(compute()))
            .saved()
            .rows
        )

    def recall(self, label: str) -> list[DataFrame]:
        """Return the previous batch's saved DataFrame in a list, or ``[]`` for the first batch."""
        if self.number == 0:
            return []
        return [self.journal.entry(label, self.number - 1).saved().rows]

    def upsert(
        self, path: str, df: DataFrame, key: Sequence[str], gone: str = "false"
    ) -> None:
        """Upsert rows into a table the job creates and owns, deleting those that match ``gone``."""
        spec = TableSpec("report", df.schema, key=key)
        table = ParquetTable.open_or_create(self.spark, path, spec)
        changes_df = df.selectExpr(
            f"IF({gone}, '-D', '+U') AS row_kind",
            "struct(*) AS row",
            f"array({self.number}L) AS position",
        )
        table.merge(changes_df)
        table.compact()


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """Base class for streaming jobs that pass each micro-batch to ``process``.

    Attributes:
        checkpoint: A directory on shared storage, used only by this job.
        interval_seconds: The trigger interval when the job runs continuously.
    """

    checkpoint: str
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("a streaming job needs a checkpoint folder")
        if self.interval_seconds <= 0:
            raise ValueError("interval_seconds must be positive")

    @abstractmethod
    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        """Return the input as a streaming DataFrame."""

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Write the outputs of one batch."""

    def batches(self, micro_batch: Batch, is_complete: bool) -> Iterator[Batch]:
        """Yield the batches to process for one Spark micro-batch."""
        yield micro_batch

    def start(
        self, spark: SparkSession, until_caught_up: bool = False
    ) -> StreamingQuery:
        checkpoint = Folder(spark, self.checkpoint)
        writer_id = self.writer(spark)
        journal = Journal(checkpoint)

        def process_micro_batch(df: DataFrame, batch_id: int) -> None:
            journal.forget_old()
            with ScratchSpace(spark) as scratch:
                micro_batch = Batch(df, batch_id, writer_id, journal, scratch)
                for batch in self.batches(micro_batch, is_complete=until_caught_up):
                    self.process(batch)

        interval = f"{int(self.interval_seconds * 1000)} milliseconds"
        trigger = (
            {"availableNow": True} if until_caught_up else {"processingTime": interval}
        )
        return (
            self.read(spark, checkpoint)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (checkpoint / "stream").path)
            .foreachBatch(process_micro_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Process all available input, then stop."""
        self.start(spark, until_caught_up=True).awaitTermination()

    def writer(self, spark: SparkSession) -> str:
        """Return the checkpoint's writer ID, which is randomly generated on the first start."""

        def generate_writer_id(staging_dir: Folder) -> None:
            (staging_dir / "name").write_text(f"stream-{uuid.uuid4().hex[:16]}")

        return (
            Folder(spark, self.checkpoint).publish_once("writer", generate_writer_id)
            / "name"
        ).read_text()


@dataclass(frozen=True, kw_only=True)
class MessageJob(StreamJob):
    """A streaming job that reads messages from ``source``."""

    source: MessageSource

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        return self.source.stream(spark, checkpoint)


def run_until_caught_up(spark: SparkSession, jobs: Sequence[StreamJob]) -> None:
    """Run jobs concurrently until all input is processed. List upstream jobs first."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(
                replace(job, interval_seconds=CATCH_UP_INTERVAL_SECONDS).start(spark)
            )
            stack.callback(queries[-1].stop)
        for query in queries:
            # Wait twice: the first call may return on a poll begun before the upstream job finished.
            query.processAllAvailable()
            query.processAllAvailable()
    # All partitions are now drained, so flush the rows that were buffered for ordering.
    for job in jobs:
        job.catch_up(spark)
