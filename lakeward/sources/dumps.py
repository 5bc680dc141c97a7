"""Database dump sources: lines of comma-separated values plus a list of field names.

Both source types return ``dump_id``, ``file_no``, ``line_no`` and ``line_text``. Lines are applied
in ascending order of the first three columns. For text files, ``numbered`` assigns the final line
numbers after the lines and any derived columns have been materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakeward.folders import Folder, ScratchSpace
from lakeward.functions.sql import any_of, literal
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class Dump:
    """A single database dump.

    Attributes:
        dump_id: The dump's ID. Higher IDs take precedence over lower ones.
        data: Path to a text file or a directory of text files.
        field_file: Path to a UTF-8 file of comma-separated field names.
        file_number: Regex whose capture group extracts the file number from a path. Defaults to
            the first digits in the file name. Files with the same number are treated as parts of
            one file, in path order.
    """

    dump_id: int
    data: str
    field_file: str
    file_number: str = r"/[^/\d]*(\d+)[^/]*$"

    def __post_init__(self) -> None:
        if f"{self.field_file}/".startswith(f"{self.data.rstrip('/')}/"):
            raise ValueError("the field file must lie outside the dump's data")


@dataclass(frozen=True)
class TextDumps:
    """Dumps read from the raw text files exported by the source database."""

    dumps: Sequence[Dump]
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not self.dumps or len({dump.dump_id for dump in self.dumps}) < len(
            self.dumps
        ):
            raise ValueError("give at least one dump, and each dump_id once")

    def field_lists(self, spark: SparkSession) -> dict[int, str]:
        files = {dump.dump_id: Folder(spark, dump.field_file) for dump in self.dumps}
        if missing := [file.path for file in files.values() if not file.exists()]:
            raise ValueError(f"there is no field file at {', '.join(missing)}")
        return {dump_id: file.read_text() for dump_id, file in files.items()}

    def read(self, spark: SparkSession) -> DataFrame:
        return with_split_line_numbers(self._located_lines(spark.read))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream lines from new files. Pass each micro-batch to ``with_split_line_numbers``."""
        # Copied files keep their modification times, and Spark would skip those older than a week.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._located_lines(reader)

    def numbered(self, materialized_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Number each file's lines from 1, even when the file is read in multiple splits.

        Each split's offset comes from a running total of line counts, so the lines are never
        sorted or collected. The input must be materialized, because a second scan could produce
        different split boundaries if executors were added or removed.
        """
        split_keys = ["dump_id", "file_no", "path", "block_start"]
        window = "PARTITION BY dump_id, file_no ORDER BY path, block_start"
        offsets_df = (
            materialized_df.groupBy(*split_keys)
            .agg(
                F.expr("count(1) AS line_count"), F.expr("max(line_no) AS last_in_task")
            )
            .selectExpr(
                *split_keys, f"sum(line_count) OVER ({window}) - last_in_task AS shift"
            )
        )
        joined_df = materialized_df.join(
            broadcast_if_small(scratch.save(offsets_df)), split_keys
        )
        return with_columns(joined_df, line_no="line_no + shift").drop(
            "path", "block_start", "shift"
        )

    def _located_lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        def read_lines(dump: Dump) -> DataFrame:
            path_expr = "try_url_decode(_metadata.file_path)"
            file_no_expr = (
                f"regexp_extract({path_expr}, {literal(dump.file_number)}, 1)"
            )
            return reader.text(
                dump.data, lineSep="\n", recursiveFileLookup=True
            ).selectExpr(
                f"{dump.dump_id:d}L AS dump_id",
                f"nvl(try_cast({file_no_expr} AS BIGINT), 0) AS file_no",
                "_metadata.file_path AS path",
                "_metadata.file_block_start AS block_start",
                "value AS line_text",
            )

        return union_all(map(read_lines, self.dumps))


@dataclass(frozen=True)
class StoredDumps:
    """Dumps stored as numbered lines in a Parquet table. Only dump IDs in ``fields`` are read."""

    path: str
    fields: Mapping[int, str]

    def field_lists(self, spark: SparkSession) -> dict[int, str]:
        return dict(self.fields)

    def read(self, spark: SparkSession) -> DataFrame:
        dump_filter = any_of(f"dump_id = {dump_id:d}" for dump_id in self.fields)
        return spark.read.parquet(self.path).filter(dump_filter)

    def numbered(self, materialized_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return materialized_df


DumpSource = TextDumps | StoredDumps


def with_split_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a provisional ``line_no`` that increases within each file split."""
    return with_columns(lines_df, line_no=f"monotonically_increasing_id() % {1 << 33}L")
