"""Streaming jobs that watch for snapshot dump files or bootstrap a table from a dump."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeward.folders import Folder
from lakeward.jobs.snapshot import SnapshotLoad
from lakeward.sources.dumps import TextDumps, with_split_line_numbers
from lakeward.streaming.ingest import IngestJob
from lakeward.streaming.runner import Batch, StreamJob


@dataclass(frozen=True, kw_only=True)
class SnapshotWatch(StreamJob):
    """Load each dump file once, as it arrives. Files may arrive in any order."""

    load: SnapshotLoad

    def __post_init__(self) -> None:
        super().__post_init__()
        if not isinstance(self.load.source, TextDumps):
            raise ValueError("only folders of text files can be watched")

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        return self.load.source.stream(spark)

    def process(self, batch: Batch) -> None:
        self.load.load(with_split_line_numbers(batch.rows), batch.scratch)


@dataclass(frozen=True, kw_only=True)
class BootstrapJob(IngestJob):
    """Load a table from a dump, then ingest the change feed. Changes always override the dump.

    The source should start at the time of the dump. The dump is not reloaded on restart.
    """

    load: SnapshotLoad

    def start(
        self, spark: SparkSession, until_caught_up: bool = False
    ) -> StreamingQuery:
        def load_snapshot(marker: Folder) -> None:
            self.load.run(spark)
            marker.create()

        Folder(spark, self.checkpoint).publish_once("loaded", load_snapshot)
        return super().start(spark, until_caught_up)
