"""Utilities for directories and scratch tables on the cluster's shared file system."""

from __future__ import annotations

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.lakeward.runFolder"
_METADATA_FILE = "_saved.json"

# Serialize renames: on the local file system, the existence check and rename are not atomic.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A Hadoop file system path that supports listing, small text file I/O and atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._hadoop("fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid one Py4J call per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, pattern: str) -> bool:
        """Return whether any entry name matches the glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging directory, deleted on exit unless it has been moved."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def move_to(self, target: Folder, overwrite: bool = False) -> bool:
        """Rename atomically. Return False and change nothing if an existing target prevents it."""
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        self._files.mkdirs(target._path.getParent())
        with _RENAME_LOCK:
            try:
                file_context.rename(self._path, target._path, options)
            except Py4JJavaError:
                if target.exists() and self.exists():
                    return False
                raise
        return True

    def save(self, rows: DataFrame, **figures: str) -> MaterializedTable:
        """Write ``rows`` as Parquet and compute the SQL aggregates in ``figures`` in one pass."""
        aggregates = [F.expr(sql).alias(name) for name, sql in figures.items()]
        observation = Observation()
        observed_df = rows.observe(
            observation, F.expr("count(1) AS _count"), *aggregates
        )
        observed_df.write.parquet(self.path)
        metrics = dict(observation.get)
        metadata = {"schema": rows.schema.jsonValue(), "figures": metrics}
        (self / _METADATA_FILE).write_text(json.dumps(metadata, default=str))
        saved_df = rows.sparkSession.read.schema(rows.schema).parquet(self.path)
        return MaterializedTable(saved_df, metrics.pop("_count"), metrics)

    def saved(self) -> MaterializedTable:
        """Load the output of ``save`` without running a Spark job. Metrics have JSON types."""
        metadata = json.loads((self / _METADATA_FILE).read_text())
        saved_df = self.spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(self.path)
        return MaterializedTable(
            saved_df, metadata["figures"].pop("_count"), metadata["figures"]
        )

    def publish_once(self, name: str, write_fn: Callable[[Folder], None]) -> Folder:
        """Atomically create the subdirectory ``name`` with ``write_fn``, unless it exists."""
        target = self / name
        if not target.exists():
            with self.staging() as staging_dir:
                write_fn(staging_dir)
                staging_dir.move_to(target)
        return target

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the running job."""
        self._files.delete(self._path, True)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")


def create_shared_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique directory under ``spark.checkpoint.dir`` that all executors can access."""
    sc = spark.sparkContext
    conf_dir = spark.conf.get(_RUN_FOLDER_SETTING, None) or spark.conf.get(
        SHARED_FOLDER_SETTING, None
    )
    if (root := conf_dir or sc.getCheckpointDir()) is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / f"lakeward-{label}-{uuid.uuid4().hex}"


@contextmanager
def leaving_nothing(spark: SparkSession) -> Iterator[None]:
    """Place shared directories created in this context under a temporary root, deleted on exit."""
    run_dir = create_shared_folder(spark, "session")
    spark.conf.set(_RUN_FOLDER_SETTING, run_dir.path)
    try:
        yield
    finally:
        spark.conf.unset(_RUN_FOLDER_SETTING)
        run_dir.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame backed by a scratch table, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


class ScratchSpace:
    """Storage for intermediate tables that truncate lineage and survive executor loss.

    When used as a context manager, it deletes its directory on exit, so any output that depends
    on these tables must be written before then.
    """

    def __init__(self, spark: SparkSession):
        self._folder = create_shared_folder(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_folder(self) -> Folder:
        return self._folder / uuid.uuid4().hex

    def save(self, rows: DataFrame, **figures: str) -> MaterializedTable:
        """Materialize ``rows`` in a new scratch directory. See ``Folder.save``."""
        return self.new_folder().save(rows, **figures)
