"""Feed health monitors: stalls, out-of-order events, volume, rejects and incomplete transactions.

The monitors do not use watermarks, because changes that arrive days late must still be counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import Folder
from lakeward.functions.sql import first_matching_label, literal, period_start
from lakeward.operators.changelog import (
    ACCEPTED,
    REJECT_REASONS,
    Feed,
    validate_messages,
)
from lakeward.operators.envelopes import (
    ARRIVAL_ORDER,
    HEADER_SCHEMA,
    MESSAGE_ID_COLUMNS,
    SEQUENCE_NUMBER,
    SOURCE_TIME,
    member,
    parse_envelopes,
)
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.offsets import PARTITION_COLUMNS
from lakeward.operators.skew import (
    with_window_aggregates,
    broadcast_if_small,
    max_before,
)
from lakeward.session import run_concurrently
from lakeward.sinks.logs import MessageLog
from lakeward.sinks.tables import ParquetTable
from lakeward.streaming.ordering import OrderedJob
from lakeward.streaming.runner import Batch, MessageJob


@dataclass(frozen=True, kw_only=True)
class LateChangesJob(OrderedJob):
    """Copy messages to ``output`` if their source time lags the latest seen in their partition."""

    SCOPE = PARTITION_COLUMNS

    output: MessageLog
    tolerance_seconds: int = 1

    def process(self, batch: Batch) -> None:
        parsed_df = parse_envelopes(batch.payloads, keep=HEADER_SCHEMA)
        events = parsed_df.selectExpr(
            *MESSAGE_ID_COLUMNS,
            f"{ARRIVAL_ORDER} AS position",
            f"{SOURCE_TIME} AS op_time",
        )
        events = batch.scratch.save(union_all([events, *batch.recall("newest")]))
        aggregates = {"newest_before": max_before("op_time")}
        lag_df = with_columns(
            with_window_aggregates(
                events.rows,
                PARTITION_COLUMNS,
                "position",
                aggregates,
                batch.scratch,
                events.count,
            ),
            seconds_late="(newest_before - op_time) DIV INTERVAL 1 SECOND",
        )
        late_df = lag_df.filter(f"seconds_late > {self.tolerance_seconds:d}").drop(
            "position"
        )
        flagged_df = batch.rows.join(
            broadcast_if_small(batch.scratch.save(late_df)), list(MESSAGE_ID_COLUMNS)
        )
        latest_df = events.rows.groupBy(*PARTITION_COLUMNS).agg(
            F.expr("max(op_time) AS op_time")
        )
        state_df = with_columns(latest_df, position="CAST(array() AS ARRAY<BIGINT>)")
        run_concurrently(
            batch.spark,
            [
                partial(self.output.append, flagged_df, batch.name),
                partial(batch.remember, "newest", lambda: state_df),
            ],
        )


@dataclass(frozen=True, kw_only=True)
class ReportJob(MessageJob):
    """Base class for jobs that upsert metrics into a table at the ``report`` path."""

    KEY: ClassVar[Sequence[str]]

    report: str

    def process(self, batch: Batch) -> None:
        batch.upsert(self.report, batch.rows, self.KEY)

    def result(self, spark: SparkSession) -> DataFrame:
        return ParquetTable(spark, self.report).read()


@dataclass(frozen=True, kw_only=True)
class StallsJob(ReportJob, OrderedJob):
    """Report each partition stall and the size of the message burst that ends it.

    The state for each partition holds the last ``burst_seconds`` of arrivals plus the preceding
    arrival, which is enough to count an ongoing burst and detect the next stall.
    """

    KEY = (*PARTITION_COLUMNS, "silent_from")
    SCOPE = PARTITION_COLUMNS

    silence_seconds: int = 600
    burst_seconds: int = 60

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 < self.burst_seconds <= self.silence_seconds:
            raise ValueError(
                "burst_seconds must be positive and at most silence_seconds"
            )

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        return super().read(spark, checkpoint).drop("msg_key", "payload")

    def process(self, batch: Batch) -> None:
        arrivals_df = batch.rows.selectExpr(
            *PARTITION_COLUMNS, "appended_at", "1L AS messages"
        )
        arrivals_df = batch.scratch.save(
            union_all([arrivals_df, *batch.recall("tail")])
        ).rows
        run_concurrently(
            batch.spark,
            [
                lambda: batch.upsert(
                    self.report, self._stalls(arrivals_df, batch), self.KEY
                ),
                partial(
                    batch.remember,
                    "tail",
                    partial(self._tail, arrivals_df, batch.reached),
                ),
            ],
        )

    def _stalls(self, arrivals_df: DataFrame, batch: Batch) -> DataFrame:
        """Detect stalls by bucketing arrivals into tumbling windows of ``burst_seconds``.

        A stall never fits within one window, and a burst spans at most two.
        """
        bucketed_df = with_columns(
            arrivals_df, slot=period_start("appended_at", self.burst_seconds)
        )
        windows_df = bucketed_df.groupBy(*PARTITION_COLUMNS, "slot").agg(
            F.expr("min(appended_at) AS resumed_at"),
            F.expr("max(appended_at) AS last_at"),
        )
        windows_df = with_columns(
            windows_df,
            silent_from="lag(last_at) OVER (PARTITION BY topic, partition_id ORDER BY slot)",
        )
        stalls_df = windows_df.filter(
            f"resumed_at > silent_from + INTERVAL {self.silence_seconds} SECONDS"
        )
        stalls_df = with_columns(
            stalls_df, slot=f"explode(array(slot, slot + {self._burst}))"
        )
        return (
            bucketed_df.join(
                batch.scratch.save(stalls_df).rows, [*PARTITION_COLUMNS, "slot"]
            )
            .filter(f"appended_at < resumed_at + {self._burst}")
            .groupBy(*self.KEY, "resumed_at")
            .agg(F.expr("sum(messages) AS burst"))
            .selectExpr(
                *self.KEY,
                "resumed_at",
                "(resumed_at - silent_from) DIV INTERVAL 1 SECOND AS silent_seconds",
                "burst",
            )
        )

    def _tail(self, arrivals_df: DataFrame, batch_end: str) -> DataFrame:
        recent = F.expr(
            f"IF(appended_at > {batch_end} - {self._burst}, appended_at, NULL) AS recent"
        )
        return (
            arrivals_df.groupBy(*PARTITION_COLUMNS, recent)
            .agg(
                F.expr("max(appended_at) AS appended_at"),
                F.expr("sum(messages) AS messages"),
            )
            .drop("recent")
        )

    @property
    def _burst(self) -> str:
        return f"INTERVAL {self.burst_seconds:d} SECONDS"


@dataclass(frozen=True, kw_only=True)
class WindowCountsJob(ReportJob):
    """Count inserts, updates and deletes per topic in tumbling windows of source time."""

    KEY = ("topic", "window_start")

    window_seconds: int = 5

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        parsed_df = parse_envelopes(
            self.source.parallel_stream(spark, checkpoint), keep=HEADER_SCHEMA
        )
        changes_df = with_columns(parsed_df, op=member("OP"), op_time=SOURCE_TIME)
        window_start = F.expr(period_start("op_time", self.window_seconds)).alias(
            "window_start"
        )
        return (
            changes_df.filter("op IN ('I', 'U', 'D') AND op_time IS NOT NULL")
            .groupBy("topic", window_start)
            .agg(
                F.expr("count_if(op = 'I') AS inserts"),
                F.expr("count_if(op = 'U') AS updates"),
                F.expr("count_if(op = 'D') AS deletes"),
            )
        )


@dataclass(frozen=True, kw_only=True)
class RejectAlertsJob(ReportJob):
    """Set ``alert`` for each topic and hour whose rejection rate exceeds the threshold."""

    KEY = ("topic", "hour_start")

    feeds: Sequence[Feed]
    max_rejected_percent: int = 20
    min_messages: int = 20

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        messages_df = self.source.parallel_stream(spark, checkpoint).filter(
            "payload IS NOT NULL"
        )
        validated_df = validate_messages(parse_envelopes(messages_df), self.feeds)
        reasons = sorted(REJECT_REASONS)
        reason_count_exprs = (
            f"sum(int(old.verdict <=> {literal(r)}) + int(new.verdict <=> {literal(r)})) AS {r}"
            for r in reasons
        )
        hour_start = F.expr(period_start("appended_at", 3600)).alias("hour_start")
        hourly_df = validated_df.groupBy("topic", hour_start).agg(
            F.expr("count(1) AS messages"),
            F.expr(
                f"count_if(old.verdict != '{ACCEPTED}' OR new.verdict != '{ACCEPTED}')"
            ).alias("rejected"),
            *map(F.expr, reason_count_exprs),
        )
        max_count = f"greatest(1, {', '.join(reasons)})"
        exceeds_threshold = f"100 * rejected > {self.max_rejected_percent:d} * messages"
        return hourly_df.selectExpr(
            *self.KEY,
            "messages",
            "rejected",
            f"{first_matching_label((reason, f'{reason} = {max_count}') for reason in reasons)} AS top_reason",
            f"messages >= {self.min_messages:d} AND {exceeds_threshold} AS alert",
        )


@dataclass(frozen=True, kw_only=True)
class TransactionsJob(ReportJob):
    """Reassemble source transactions across topics and partitions, and flag sequence gaps.

    Spark's state store holds the sequence numbers seen, plus one fixed-size entry per transaction
    regardless of its size. Each batch reads and reports only the transactions it updates.
    """

    KEY = ("transaction_id",)

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        parsed_df = parse_envelopes(
            self.source.parallel_stream(spark, checkpoint), keep=HEADER_SCHEMA
        )
        events_df = with_columns(
            parsed_df, transaction_id=member("TRANSACTION_ID"), seq=SEQUENCE_NUMBER
        )
        events_df = events_df.filter("transaction_id IS NOT NULL AND seq > 0")
        arrivals_df = events_df.select("transaction_id", "topic", "appended_at")
        distinct_seqs_df = events_df.select("transaction_id", "seq").dropDuplicates()
        transactions_df = (
            union_all([arrivals_df, distinct_seqs_df])
            .groupBy("transaction_id")
            .agg(
                F.expr("count(appended_at) AS messages"),
                F.expr("count(seq) AS distinct_seqs"),
                F.expr("max(seq) AS max_seq"),
                F.expr("size(collect_set(topic)) AS topics"),
                F.expr("min(appended_at) AS first_at"),
                F.expr("max(appended_at) AS last_at"),
            )
        )
        return with_columns(transactions_df, gapless="distinct_seqs = max_seq")
