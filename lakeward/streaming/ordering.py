"""Emit batches in arrival order, regardless of how the log is split into files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.folders import Folder
from lakeward.functions.sql import from_micros, join_as_text, literal, to_micros
from lakeward.operators.envelopes import ARRIVAL_ORDER
from lakeward.operators.frames import union_all
from lakeward.operators.offsets import PARTITION_COLUMNS
from lakeward.streaming.runner import Batch, MessageJob

Position = list[int]
_LABEL = "order"


class LateMessageError(RuntimeError):
    """Raised when a message sorts before messages that have already been committed."""


@dataclass(frozen=True)
class _ReleasePlan:
    """Describes which messages a source micro-batch releases. Scales with the partition count.

    Attributes:
        newest: Latest position seen per scope and partition.
        horizons: Watermark per scope: the position up to which messages are released.
        cuts: Arrival-time boundaries that split the released messages into batches.
        next_number: Number of the first batch after those in this plan.
        size: Upper bound on the message count, including buffered messages.
    """

    newest: dict[str, dict[str, Position]] = field(default_factory=dict)
    horizons: dict[str, Position] = field(default_factory=dict)
    cuts: Sequence[int] = ()
    next_number: int = 0
    size: int = 0

    @classmethod
    def read(cls, plan_dir: Folder) -> _ReleasePlan:
        return cls(**json.loads((plan_dir / "release.json").read_text()))

    @property
    def holds_back(self) -> bool:
        return any(
            max(self.newest[scope].values()) > pos
            for scope, pos in self.horizons.items()
        )


@dataclass(frozen=True, kw_only=True)
class OrderedJob(MessageJob):
    """Base class for jobs that depend on message order within each ``SCOPE`` key.

    Reads all new files at once and splits them into batches by arrival time. A continuous run
    buffers messages beyond the position that all partitions have reached; an ``until_caught_up``
    run flushes everything. A message that still arrives too late fails the job.

    Attributes:
        idle_seconds: How long, in arrival time, an idle partition can block the others.
        disorder_seconds: Tolerance for out-of-order messages within a partition.
        accept_late: Whether to process late messages out of order instead of failing.
    """

    SCOPE: ClassVar[Sequence[str]] = ()

    idle_seconds: int = 300
    disorder_seconds: int = 0
    accept_late: bool = False

    def read(self, spark: SparkSession, checkpoint: Folder) -> DataFrame:
        (checkpoint / "nudges").create()
        triggers_df = spark.readStream.text((checkpoint / "nudges").path).drop("value")
        return union_all([self.source.uncut_stream(spark, checkpoint), triggers_df])

    def start(
        self, spark: SparkSession, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start the query, flushing buffered messages if ``until_caught_up`` is set.

        Spark only runs a batch when there is new input, so an empty file triggers the flush.
        """
        checkpoint = Folder(spark, self.checkpoint)
        last_id = max((checkpoint / _LABEL).names(), key=int, default=None)
        if (
            until_caught_up
            and last_id
            and _ReleasePlan.read(checkpoint / _LABEL / last_id).holds_back
        ):
            (checkpoint / "nudges" / uuid.uuid4().hex).write_text("")
        return super().start(spark, until_caught_up)

    def batches(self, source_batch: Batch, is_complete: bool) -> Iterator[Batch]:
        prev_plan, df = _ReleasePlan(), source_batch.rows.drop("file")
        if source_batch.number:
            prev_dir = source_batch.journal.entry(_LABEL, source_batch.number - 1)
            prev_plan = _ReleasePlan.read(prev_dir)
            if prev_plan.holds_back:
                df = df.unionByName((prev_dir / "held").saved().rows)

        def write_plan(plan_dir: Folder) -> None:
            plan = self._release(source_batch.rows, prev_plan, is_complete)
            (plan_dir / "release.json").write_text(json.dumps(asdict(plan)))
            if plan.holds_back:
                after_watermark = f"{ARRIVAL_ORDER} > {self._per_scope(plan.horizons)}"
                (plan_dir / "held").save(df.filter(after_watermark))

        plan = _ReleasePlan.read(source_batch.record(_LABEL, write_plan))
        watermark = self._per_scope(plan.horizons)
        if plan.holds_back:
            df = df.filter(f"{ARRIVAL_ORDER} <= {watermark}")
        if plan.cuts:
            df = source_batch.scratch.save(df.repartitionByRange("appended_at")).rows
        first_id = plan.next_number - len(plan.cuts) - 1
        for batch_id, (lower, upper) in enumerate(
            pairwise([None, *plan.cuts, None]), first_id
        ):
            batch_df, batch_end = df, f"{watermark}[0]"
            if lower is not None:
                batch_df = batch_df.filter(f"appended_at > {from_micros(f'{lower}L')}")
            if upper is not None:
                batch_df = batch_df.filter(f"appended_at <= {from_micros(f'{upper}L')}")
                batch_end = f"least({batch_end}, {upper}L)"
            batch_end = (
                f"greatest({batch_end}, {self._per_scope(prev_plan.horizons)}[0])"
            )
            yield replace(
                source_batch,
                rows=batch_df,
                number=batch_id,
                size=plan.size,
                reached=from_micros(batch_end),
            )

    def _release(
        self, df: DataFrame, prev_plan: _ReleasePlan, is_complete: bool
    ) -> _ReleasePlan:
        scope = F.expr(self._scope).alias("scope")
        stats_df = df.groupBy(
            scope, F.expr(join_as_text(PARTITION_COLUMNS)).alias("name")
        ).agg(
            F.expr(f"min({ARRIVAL_ORDER}) AS first"),
            F.expr(f"max({ARRIVAL_ORDER}) AS last"),
            F.expr("count(1) AS messages"),
            F.expr("collect_set(xxhash64(file)) AS files"),
        )
        latest = {
            scope: dict(positions) for scope, positions in prev_plan.newest.items()
        }
        size = prev_plan.size if prev_plan.holds_back else 0
        files = set()
        for partition in stats_df.collect():
            if (
                partition.first < prev_plan.horizons.get(partition.scope, [])
                and not self.accept_late
            ):
                raise LateMessageError(
                    f"offset {partition.first[2]} of {partition.name} comes after later messages"
                    " were committed; set accept_late to go on, and raise idle_seconds or"
                    " disorder_seconds to wait longer"
                )
            positions = latest.setdefault(partition.scope, {})
            positions[partition.name] = max(
                partition.last, positions.get(partition.name, [])
            )
            size = size + partition.messages
            files = files.union(partition.files)
        watermarks = {
            scope: max(
                self._horizon(positions, is_complete), prev_plan.horizons.get(scope, [])
            )
            for scope, positions in latest.items()
        }
        boundaries = []
        batch_count = self.source.batches_for(len(files))
        if batch_count > 1:
            fractions = [index / batch_count for index in range(1, batch_count)]
            quantiles_df = df.select(
                F.percentile_approx(F.expr(to_micros("appended_at")), fractions)
            )
            boundaries = sorted(set(quantiles_df.first()[0]))
        return _ReleasePlan(
            latest,
            watermarks,
            boundaries,
            prev_plan.next_number + len(boundaries) + 1,
            size,
        )

    def _horizon(
        self, positions: Mapping[str, Position], is_complete: bool
    ) -> Position:
        max_position = max(positions.values())
        if is_complete:
            return max_position
        micros, *rest = max(
            min(positions.values()), [max_position[0] - self.idle_seconds * 1_000_000]
        )
        return [micros - self.disorder_seconds * 1_000_000, *rest]

    @property
    def _scope(self) -> str:
        return join_as_text(["'all'", *self.SCOPE])

    def _per_scope(self, positions: Mapping[str, Position]) -> str:
        """Build a SQL expression that looks up the position for a message's scope."""
        pairs = (
            f"{literal(s)}, array({', '.join(map(str, pos))})"
            for s, pos in positions.items()
        )
        return f"CAST(map({', '.join(pairs)}) AS MAP<STRING, ARRAY<BIGINT>>)[{self._scope}]"
