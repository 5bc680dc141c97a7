"""Batch jobs that clean or split a stored message log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from lakeward.folders import ScratchSpace
from lakeward.functions.cipher import Rekey
from lakeward.functions.sql import identifier
from lakeward.operators import changelog
from lakeward.operators.changelog import ACCEPTED, Feed
from lakeward.operators.dead_letters import dead_letters, with_dead_letters
from lakeward.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    parse_envelopes,
    rewrite_envelopes,
)
from lakeward.operators.frames import repartition_if_small
from lakeward.session import run_concurrently
from lakeward.sinks.logs import FolderLog, MessageLog
from lakeward.sources.logs import StoredLog


@dataclass(frozen=True, kw_only=True)
class CleanFeed:
    """Copy payloads that are valid JSON objects as compact JSON, once per ``run_name``."""

    source: StoredLog
    output: MessageLog
    run_name: str

    def run(self, spark: SparkSession) -> None:
        messages_df = repartition_if_small(self.source.read(spark), *MESSAGE_ID_COLUMNS)
        rewritten_df = rewrite_envelopes(messages_df, Rekey(), salvage_passes=0)
        self.output.append(
            rewritten_df.filter("readable").drop("readable"), self.run_name
        )


@dataclass(frozen=True, kw_only=True)
class SplitFeed:
    """Write typed change records and dead letters to separate outputs, parsing each message once.

    Each change record stores its row in a column named after its topic. Writes to directory
    outputs are idempotent for a given ``run_name``.
    """

    source: StoredLog
    feeds: Sequence[Feed]
    accepted: FolderLog
    rejected: MessageLog
    run_name: str

    def run(self, spark: SparkSession) -> None:
        topic_by_column = {
            f"row_{index}": feed.topic for index, feed in enumerate(self.feeds)
        }
        common_columns = [*MESSAGE_ID_COLUMNS, "appended_at", "image_no", "row_kind"]
        parsed_df = parse_envelopes(
            repartition_if_small(self.source.read(spark), *MESSAGE_ID_COLUMNS)
        )
        images_df = changelog.explode_images(
            changelog.validate_messages(parsed_df, self.feeds)
        )
        validated_df = with_dead_letters(images_df, self.feeds).select(
            *common_columns, *topic_by_column, "verdict", "op", "target_table", "letter"
        )
        with ScratchSpace(spark) as scratch:
            validated_df = scratch.save(validated_df).rows
            changes_df = validated_df.filter(f"verdict = '{ACCEPTED}'").selectExpr(
                *common_columns,
                *(
                    f"{column} AS {identifier(topic)}"
                    for column, topic in topic_by_column.items()
                ),
            )
            outputs = [
                (self.accepted, changes_df),
                (self.rejected, dead_letters(validated_df)),
            ]
            run_concurrently(
                spark, (partial(log.append, df, self.run_name) for log, df in outputs)
            )
