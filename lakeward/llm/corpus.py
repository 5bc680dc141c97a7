"""Helpers for reading, filtering and materializing document tables."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.folders import MaterializedTable, ScratchSpace
from lakeward.functions.sql import identifier
from lakeward.operators.frames import repartition_if_small
from lakeward.operators.skew import broadcast_if_small

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.page.size.row.check.min": "1",
}


class Steps(ScratchSpace):
    """Scratch space that applies ``STEP_SETTINGS`` while materializing corpus-wide steps.

    A step's shuffle files are not needed once its table is written, so they are cleaned up
    immediately instead of at a later garbage collection. Rows are large, so they are read, passed
    to Python and written in small batches. Configs already set on the session are not overridden.
    """

    def save(self, rows: DataFrame, **figures: str) -> MaterializedTable:
        conf = rows.sparkSession.conf
        with ExitStack() as stack:
            for name, value in STEP_SETTINGS.items():
                if conf.get(name, None) is None:
                    stack.callback(conf.unset, name)
                    conf.set(name, value)
            return super().save(rows, **figures)


def persist_result(rows: DataFrame) -> MaterializedTable:
    """Materialize a result in its own directory, so that it outlives the intermediate tables."""
    return Steps(rows.sparkSession).save(rows)


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``.

    Null text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = F.expr("make_valid_utf8(nvl(text, '')) AS text")
    return repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), text, *extra_columns), "doc_id"
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_id``, preserving all columns.

    Rows with the same id are kept or dropped together. Null ids never match, so those rows are kept.
    """
    rejected_ids = persist_result(rejected.select("doc_id").distinct())
    filtered = documents.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")
    return filtered.select([filtered[identifier(name)] for name in documents.columns])
