"""Replay dead letters after a column is added to the source schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from lakeward.folders import ScratchSpace
from lakeward.operators import changelog
from lakeward.operators.changelog import DECODE_ERROR, IS_EFFECTIVE, Feed
from lakeward.operators.dead_letters import dead_letters, with_dead_letters
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS, ORDERS, parse_envelopes
from lakeward.operators.frames import repartition_if_small
from lakeward.sinks.logs import FolderLog, MessageLog
from lakeward.sinks.tables import ParquetTable
from lakeward.sources.logs import MESSAGE_SCHEMA


@dataclass(frozen=True, kw_only=True)
class Redrive:
    """Add a column to a table, then revalidate and replay its dead letters.

    Newly accepted changes keep their original position, so they never overwrite a newer row or
    undo a newer delete. Row images already accepted by the ingest job are not reapplied, and reruns
    are idempotent. Restart the table's ingest job afterwards to pick up the new column.

    Attributes:
        table: Target table.
        topic: Source topic for the table.
        dead_letters: Dead-letter log of the ingest job. Its fields are already rekeyed.
        column: Name of the column to append to the schema.
        column_type: SQL type of the new column.
        still_rejected: Output log for records that fail again, with their updated reason.
        order: Change ordering that the ingest job uses to resolve conflicts.
        completeness: Completeness rule that the ingest job uses to validate row images.
    """

    table: ParquetTable
    topic: str
    dead_letters: FolderLog
    column: str
    column_type: str
    still_rejected: MessageLog
    order: str = "arrival"
    completeness: str = changelog.BY_POSITION

    def __post_init__(self) -> None:
        if (
            self.order not in ORDERS
            or self.completeness not in changelog.COMPLETENESS_RULES
        ):
            raise ValueError(
                f"unknown order {self.order!r} or rule {self.completeness!r}"
            )
        if self.still_rejected == self.dead_letters:
            raise ValueError("what is still rejected must go to another log")

    def run(self, spark: SparkSession) -> None:
        self.table.add_column(self.column, DataType.fromDDL(self.column_type))
        feeds = [Feed(self.topic, self.table.spec)]
        dead_letters_df = self.dead_letters.read(
            spark, f"{MESSAGE_SCHEMA}, image_no int"
        ).selectExpr(
            *MESSAGE_ID_COLUMNS, "appended_at", "payload", "image_no AS rejected_image"
        )
        parsed_df = parse_envelopes(
            repartition_if_small(dead_letters_df, *MESSAGE_ID_COLUMNS)
        )
        images_df = changelog.explode_images(
            changelog.validate_messages(parsed_df, feeds, self.completeness)
        )
        # A decode error in the before image also applies to the after image.
        replay_filter = (
            f"image_no = rejected_image OR image_no = 0 AND verdict = '{DECODE_ERROR}'"
        )
        validated_df = with_dead_letters(
            images_df.filter(replay_filter), feeds
        ).selectExpr(
            *MESSAGE_ID_COLUMNS,
            "appended_at",
            "image_no",
            "row_kind",
            "verdict",
            "op",
            "target_table",
            "letter",
            "row_0 AS row",
            f"{ORDERS[self.order]} AS position",
        )
        checksum_expr = "hex(nvl(bit_xor(xxhash64(position, image_no, verdict)), 0))"
        with ScratchSpace(spark) as scratch:
            materialized = scratch.save(validated_df, content=checksum_expr)
            self.table.merge(materialized.rows.filter(IS_EFFECTIVE))
            batch_id = f"redrive-{materialized.figures['content']}"
            self.still_rejected.append(dead_letters(materialized.rows), batch_id)
        self.table.compact()
