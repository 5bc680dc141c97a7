"""Load database exports into a keyed table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeward.folders import ScratchSpace
from lakeward.functions.cipher import Rekey
from lakeward.operators import snapshots
from lakeward.operators.changelog import IS_REJECTED, IS_EFFECTIVE
from lakeward.operators.frames import with_columns, sum_metrics_by_key
from lakeward.session import run_concurrently
from lakeward.sinks.logs import FolderLog, MessageLog
from lakeward.sinks.tables import KeyedTable
from lakeward.sources.dumps import DumpSource


@dataclass(frozen=True, kw_only=True)
class SnapshotLoad:
    """Upsert database dumps into a table, keeping the last line per key. Never deletes rows.

    In a Parquet table, change feed records always take precedence over dump records, regardless
    of write order.

    Attributes:
        source: The dumps to read.
        table: The target table.
        dead_letters: Sink for rejected lines and their rejection reasons.
        forward: Sink that receives each line as an insert message before validation, except lines
            with too few fields. A folder of these messages can be used as an ingest source; their
            topic is the table name.
        ledger: Sink for per-file counts.
        rekey: Field re-encryption settings, applied before anything is written.
    """

    source: DumpSource
    table: KeyedTable
    dead_letters: MessageLog
    forward: MessageLog | None = None
    ledger: FolderLog | None = None
    rekey: Rekey = Rekey()

    def run(self, spark: SparkSession) -> None:
        """Load all dumps. Log appends are keyed by content hash, so reruns add no duplicates."""
        with ScratchSpace(spark) as scratch:
            self.load(self.source.read(spark), scratch)

    def load(self, lines: DataFrame, scratch: ScratchSpace) -> None:
        spark = lines.sparkSession
        field_lists = self.source.field_lists(spark)
        validated = snapshots.validate_lines(
            lines, field_lists, self.table.spec, self.rekey
        )
        materialized = scratch.save(
            with_columns(
                validated.drop("position"),
                line_hash="xxhash64(dump_id, file_no, line_text, verdict)",
                line_text="IF(image IS NULL, line_text, NULL)",
                image="image" if self.forward else f"IF({IS_REJECTED}, image, NULL)",
            ),
            content="hex(xxhash64(sum(CAST(line_hash AS DECIMAL(20)))))",
        )
        validated = with_columns(
            self.source.numbered(materialized.rows, scratch),
            position=snapshots.DUMP_ORDER,
        )
        batch_id = f"dumps-{materialized.figures['content']}"
        outputs = [
            (
                self.dead_letters,
                snapshots.rejected_lines(validated, self.table.spec.name),
            ),
            (
                self.forward,
                snapshots.forwarded_inserts(validated, self.table.spec.name),
            ),
            (self.ledger, snapshots.file_ledger(validated)),
        ]
        append_tasks = [partial(log.append, df, batch_id) for log, df in outputs if log]
        merge_task = partial(
            self.table.merge, validated.filter(IS_EFFECTIVE), from_dump=True
        )
        run_concurrently(spark, [merge_task, *append_tasks])
        self.table.compact()

    def account(self, spark: SparkSession) -> DataFrame:
        """Return the ``ledger`` with ``live_rows`` per file, for a table loaded only from dumps."""
        file_keys = ["dump_id", "file_no"]
        metrics = snapshots.LEDGER_METRICS
        ledger = self.ledger.read(
            spark, ", ".join(f"{name} bigint" for name in (*file_keys, *metrics))
        )
        live_rows = (
            self.table.read(stamps=True)
            .filter("_stamp.position IS NOT NULL")
            .selectExpr(
                "_stamp.position[0] AS dump_id", "_stamp.position[1] AS file_no"
            )
        )
        return sum_metrics_by_key(
            [ledger, with_columns(live_rows, live_rows="1L")],
            file_keys,
            [*metrics, "live_rows"],
        )
