"""Message log offsets: start positions, consumer lag and gap detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import literal, timestamp_literal
from lakeward.operators.frames import with_columns, top_per_key, union_all

PARTITION_COLUMNS = ["topic", "partition_id"]
START_MODES = ("earliest", "latest", "timestamp", "offsets", "committedoffsets")

# Offsets are grouped into blocks of 2**BLOCK_BITS, so no step handles a whole partition at once.
BLOCK_BITS = 16


@dataclass(frozen=True)
class StartPosition:
    """The position at which a consumer starts reading each partition.

    Attributes:
        mode: One of ``START_MODES``, case-insensitive.
        timestamp: For ``timestamp``, the UTC time of the first message to read.
        offset: For ``offsets``, the first offset to read; it does not have to exist.
        group: For ``committedoffsets``, the consumer group whose offsets to resume from.
        commits: For ``committedoffsets``, the path of a Parquet table of commits with the columns
            ``group_id``, ``topic``, ``partition_id``, ``next_offset`` and ``committed_at``.
            The ``progress`` log of an ingest or copy job is such a table.
    """

    mode: str = "earliest"
    timestamp: datetime | None = None
    offset: int | None = None
    group: str | None = None
    commits: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", self.mode.lower())
        if self.mode not in START_MODES:
            raise ValueError(
                f"unknown start mode {self.mode!r}; use one of {START_MODES}"
            )
        required = {
            "timestamp": ["timestamp"],
            "offsets": ["offset"],
            "committedoffsets": ["group", "commits"],
        }
        if missing := [
            name for name in required.get(self.mode, []) if getattr(self, name) is None
        ]:
            raise ValueError(f"start mode {self.mode} needs {' and '.join(missing)}")

    def committed_offsets(self, spark: SparkSession) -> DataFrame:
        """Read the ``latest_commits`` of the configured consumer group."""
        commits = spark.read.option("recursiveFileLookup", "true").parquet(self.commits)
        return latest_commits(commits.filter(f"group_id = {literal(self.group)}"))


def to_offset_commits(
    messages: DataFrame, group_id: str, *extra_aggs: Column
) -> DataFrame:
    """Build the offset commits for a group that has consumed ``messages``, plus ``extra_aggs``."""
    next_offset = F.expr("max(msg_offset) + 1 AS next_offset")
    offsets = messages.groupBy(*PARTITION_COLUMNS).agg(next_offset, *extra_aggs)
    return with_columns(
        offsets,
        group_id=literal(group_id),
        committed_at=timestamp_literal(datetime.now(UTC)),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, even if an earlier offset was higher."""
    keys = ["group_id", *PARTITION_COLUMNS]
    latest = top_per_key(commits, keys, "struct(committed_at, next_offset)")
    return latest.selectExpr(*keys, "next_offset AS committed_offset")


def start_offsets(
    log_df: DataFrame, start_positions: Sequence[StartPosition]
) -> DataFrame:
    """Resolve the ``start_offset`` of every partition for each ``start_mode`` in a single pass."""
    timestamp_aggs = [
        F.expr(
            f"min(IF(appended_at >= {timestamp_literal(start.timestamp)}, msg_offset, NULL)) AS at_{index}"
        )
        for index, start in enumerate(start_positions)
        if start.mode == "timestamp"
    ]
    bounds = log_df.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) + 1 AS end_offset"),
        *timestamp_aggs,
    )
    stack_args = []
    for index, start in enumerate(start_positions):
        if start.mode == "committedoffsets":
            latest = start.committed_offsets(log_df.sparkSession)
            committed = latest.selectExpr(
                *PARTITION_COLUMNS, f"committed_offset AS at_{index}"
            )
            bounds = bounds.join(committed, PARTITION_COLUMNS, "left")
        offset_expr = {
            "earliest": "first_offset",
            "latest": "end_offset",
            "timestamp": f"coalesce(at_{index}, end_offset)",
            "offsets": f"{start.offset}L",
            "committedoffsets": f"coalesce(at_{index}, first_offset)",
        }[start.mode]
        stack_args.append(f"'{start.mode}', {offset_expr}")
    unpivot_expr = f"stack({len(start_positions)}, {', '.join(stack_args)}) AS (start_mode, start_offset)"
    return bounds.selectExpr(*PARTITION_COLUMNS, unpivot_expr)


def with_backlog(
    log_df: DataFrame, consumers: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each consumer's ``backlog`` from its ``start_offset`` onward, and ``oldest_waiting``.

    To avoid a fan-out of the whole log per consumer, blocks after the start offset are counted
    from a shared aggregate. Only the block containing the start offset is joined row by row.
    """
    consumer_cols = consumers.columns
    consumers = with_columns(
        scratch.save(consumers).rows, start_block=_block_id_expr("start_offset")
    )
    log_df = with_columns(
        log_df.select(*PARTITION_COLUMNS, "msg_offset", "appended_at"),
        block=_block_id_expr("msg_offset"),
    )
    block_stats = log_df.groupBy(*PARTITION_COLUMNS, "block").agg(
        F.expr("count(1) AS messages"), F.expr("min(appended_at) AS appended_at")
    )
    later_blocks = consumers.join(block_stats, PARTITION_COLUMNS).filter(
        "block > start_block"
    )
    start_block_messages = (
        log_df.withColumnRenamed("block", "start_block")
        .join(consumers, [*PARTITION_COLUMNS, "start_block"])
        .filter("msg_offset >= start_offset")
    )
    partial_counts = [
        with_columns(consumers, messages="0L"),
        later_blocks,
        with_columns(start_block_messages, messages="1L"),
    ]
    return (
        union_all(partial_counts)
        .groupBy(*consumer_cols)
        .agg(
            F.expr("sum(messages) AS backlog"),
            F.expr("min(appended_at) AS oldest_waiting"),
        )
    )


def consumer_lag(
    log_df: DataFrame, commits: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute each consumer group's lag in every partition of the topics it consumes."""
    latest = latest_commits(commits)
    bounds = log_df.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) + 1 AS end_offset"),
    )
    subscribed_partitions = (
        latest.select("group_id", "topic").distinct().join(bounds, "topic")
    )
    consumers = with_columns(
        subscribed_partitions.join(latest, ["group_id", *PARTITION_COLUMNS], "left"),
        start_offset="coalesce(committed_offset, first_offset)",
    )
    return with_backlog(log_df, consumers, scratch).selectExpr(
        "group_id",
        *PARTITION_COLUMNS,
        "committed_offset",
        "end_offset",
        "backlog AS messages_behind",
        "oldest_waiting",
    )


def offset_gaps(log_df: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition.

    Consecutive messages are compared within each offset block. A second comparison finds gaps
    between blocks, using only the first and last message of each block.
    """
    message_expr = "struct(msg_offset, appended_at)"
    messages = log_df.selectExpr(
        *PARTITION_COLUMNS,
        f"{_block_id_expr('msg_offset')} AS block",
        f"{message_expr} AS high",
    )
    prev_in_block = "lag(high) OVER (PARTITION BY topic, partition_id, block ORDER BY high.msg_offset)"
    prev_block_end = (
        "lag(last_message) OVER (PARTITION BY topic, partition_id ORDER BY block)"
    )
    blocks = messages.groupBy(*PARTITION_COLUMNS, "block").agg(
        F.expr(f"{_block_boundary_expr('min')} AS high"),
        F.expr(f"{_block_boundary_expr('max')} AS last_message"),
    )
    adjacent_pairs = union_all(
        [
            with_columns(messages, low=prev_in_block),
            with_columns(blocks, low=prev_block_end),
        ]
    )
    return adjacent_pairs.filter("high.msg_offset - low.msg_offset > 1").selectExpr(
        *PARTITION_COLUMNS,
        "low.msg_offset + 1 AS first_missing",
        "high.msg_offset - 1 AS last_missing",
        "high.msg_offset - low.msg_offset - 1 AS missing",
        "low.appended_at AS before_at",
        "high.appended_at AS after_at",
    )


def _block_id_expr(offset_col: str) -> str:
    return f"shiftright({offset_col}, {BLOCK_BITS})"


def _block_boundary_expr(agg_func: str) -> str:
    return f"""named_struct('msg_offset', {agg_func}(high.msg_offset),
        'appended_at', {agg_func}_by(high.appended_at, high.msg_offset))"""
