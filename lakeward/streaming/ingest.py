"""Apply a CDC stream of inserts, updates and deletes to keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import Folder
from lakeward.functions.cipher import Rekey
from lakeward.functions.sql import literal
from lakeward.operators import changelog
from lakeward.operators.changelog import IS_REJECTED, SKIPPED, IS_EFFECTIVE, Feed
from lakeward.operators.dead_letters import dead_letters, with_dead_letters
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS, ORDERS, parse_envelopes
from lakeward.operators.frames import with_columns, sum_metrics_by_key
from lakeward.operators.offsets import to_offset_commits
from lakeward.session import run_concurrently
from lakeward.sinks.catalog import CatalogTable
from lakeward.sinks.logs import FolderLog, MessageLog
from lakeward.sinks.tables import KeyedTable
from lakeward.streaming.runner import Batch, MessageJob

PROGRESS_SCHEMA = (
    "topic string, partition_id bigint, next_offset bigint,"
    " messages bigint, upserts bigint, deletes bigint, dead_letters bigint"
)


@dataclass(frozen=True)
class Route:
    """Maps a topic to its target table and field rekeying settings."""

    topic: str
    table: KeyedTable
    rekey: Rekey = Rekey()

    @property
    def feed(self) -> Feed:
        return Feed(self.topic, self.table.spec, self.rekey)


@dataclass(frozen=True, kw_only=True)
class IngestJob(MessageJob):
    """Parse or repair, rekey, cast and validate each message, then merge or reject it.

    Attributes:
        source: Message source. Topics without a route are ignored.
        routes: Target table for each topic.
        dead_letters: Sink for all rejected records and their rejection reasons.
        progress: Sink for each batch's per-partition offsets and counts.
        group: Consumer group under which offsets are committed to ``progress``.
        order: Ordering that determines the latest change to a key: ``arrival``, ``offset``
            (within a single partition) or ``source`` (source commit order).
        completeness: Rule for checking that a row image is complete; see ``changelog.verdict``.
        delete_old_keys: Whether an update that changes the key also deletes the old row.
        salvage_passes: Maximum number of repair passes for a malformed payload.
        lax_json: Whether to accept non-standard JSON, such as single quotes and unquoted names.
    """

    routes: Sequence[Route]
    dead_letters: MessageLog
    progress: FolderLog | None = None
    group: str = "ingest"
    order: str = "arrival"
    completeness: str = changelog.BY_POSITION
    delete_old_keys: bool = False
    salvage_passes: int = 1
    lax_json: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        topics = [route.topic for route in self.routes]
        if not topics or len(set(topics)) < len(topics):
            raise ValueError("give at least one route, and at most one per topic")
        if self.source.topics and (
            unsubscribed := set(topics) - set(self.source.topics)
        ):
            raise ValueError(
                f"the source does not read the routed topics {sorted(unsubscribed)}"
            )
        if self.order not in ORDERS:
            raise ValueError(f"unknown order {self.order!r}; use one of {list(ORDERS)}")
        if self.order == "offset" and self.source.partition is None:
            raise ValueError(
                "offsets compare only within a partition; assign one to the source"
            )
        if self.order == "source" and any(
            isinstance(r.table, CatalogTable) for r in self.routes
        ):
            raise ValueError(
                "source order needs a table that stores each row's position"
            )
        if self.completeness not in changelog.COMPLETENESS_RULES:
            raise ValueError(f"unknown completeness rule {self.completeness!r}")

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        self.dead_letters.open(spark)
        return changelog.filter_by_feeds(
            super().read(spark, checkpoint), self.feeds
        ).drop("msg_key")

    @property
    def feeds(self) -> list[Feed]:
        return [route.feed for route in self.routes]

    def process(self, batch: Batch) -> None:
        validated_df = batch.scratch.save(self.judge(batch.payloads)).rows
        # Write tables first so a repair never looks up a row that its batch has not written yet.
        self.write_tables(batch, validated_df)
        write_logs = partial(self._write_logs, batch, validated_df)
        run_concurrently(
            batch.spark, [write_logs, *(route.table.compact for route in self.routes)]
        )

    def _write_logs(self, batch: Batch, validated_df: DataFrame) -> None:
        """Write dead letters before progress, so a consumer resuming from it misses none."""
        self.dead_letters.append(dead_letters(validated_df), batch.name)
        if self.progress:
            self.progress.append(
                _build_progress_commits(validated_df, self.group), batch.name
            )

    def judge(self, messages_df: DataFrame) -> DataFrame:
        """Return one row per validation result or null payload, with all columns the sinks need."""
        feeds = self.feeds
        row_columns = [f"row_{index}" for index in range(len(feeds))]
        parsed_df = parse_envelopes(messages_df, self.salvage_passes, self.lax_json)
        validated_df = changelog.validate_messages(parsed_df, feeds, self.completeness)
        if self.delete_old_keys:
            validated_df = changelog.convert_old_keys_to_deletes(validated_df, feeds)
        images_df = with_columns(
            changelog.explode_images(validated_df, keep_sideless=True),
            position=ORDERS[self.order],
            verdict=f"nvl(verdict, '{SKIPPED}')",
        )
        return with_dead_letters(images_df, feeds).selectExpr(
            *MESSAGE_ID_COLUMNS,
            "appended_at",
            "position",
            "image_no",
            "row_kind",
            "verdict",
            "op",
            "target_table",
            "letter",
            *(
                f"IF({IS_EFFECTIVE}, {column}, NULL) AS {column}"
                for column in row_columns
            ),
        )

    def changes(self, validated_df: DataFrame, route: Route) -> DataFrame:
        """Return a route's accepted changes with their typed ``row`` column."""
        accepted_df = validated_df.filter(
            f"topic = {literal(route.topic)} AND {IS_EFFECTIVE}"
        )
        return accepted_df.withColumnRenamed(f"row_{self.routes.index(route)}", "row")

    def write_tables(self, batch: Batch, validated_df: DataFrame) -> None:
        merges = (
            partial(route.table.merge, self.changes(validated_df, route))
            for route in self.routes
        )
        run_concurrently(batch.spark, merges)

    def account(self, spark: SparkSession, route: Route, **sum_exprs: str) -> DataFrame:
        """Summarize the job's output so far for each source partition of a route.

        Returns ``next_offset`` from ``progress``, the ``dead_letters`` count from a folder log,
        and ``live_rows``, the number of rows in a Parquet table last written by the partition.
        Each expression in ``sum_exprs`` is summed over those rows.
        """
        topic_filter = f"topic = {literal(route.topic)}"
        progress_df = self.progress.read(spark, PROGRESS_SCHEMA).filter(topic_filter)
        dead_letters_df = self.dead_letters.read(spark, PROGRESS_SCHEMA).filter(
            topic_filter
        )
        live_df = route.table.read(stamps=True).filter(
            "_stamp.is_change AND size(_stamp.position) > 0"
        )
        partition_expr = (
            f"element_at(_stamp.position, {-1 if self.order == 'offset' else -2})"
        )
        metric_dfs = [
            progress_df.select("partition_id", "next_offset"),
            dead_letters_df.selectExpr("partition_id", "1L AS dead_letters"),
            with_columns(
                live_df, partition_id=partition_expr, live_rows="1L", **sum_exprs
            ),
        ]
        metrics = ["dead_letters", "live_rows", *sum_exprs]
        return sum_metrics_by_key(
            metric_dfs,
            ["partition_id"],
            metrics,
            F.expr("max(next_offset) AS next_offset"),
        )


def _build_progress_commits(validated_df: DataFrame, group: str) -> DataFrame:
    return to_offset_commits(
        validated_df,
        group,
        F.expr("count_if(nvl(image_no, 0) = 0) AS messages"),
        F.expr(f"count_if({IS_EFFECTIVE} AND row_kind != '-D') AS upserts"),
        F.expr(f"count_if({IS_EFFECTIVE} AND row_kind = '-D') AS deletes"),
        F.expr(f"count_if({IS_REJECTED}) AS dead_letters"),
    )
