"""Jobs that relay messages unchanged, rekeyed, or with producer retries deduplicated."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from lakeward.functions.cipher import Rekey
from lakeward.operators import envelopes
from lakeward.operators.changelog import MALFORMED
from lakeward.operators.envelopes import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.offsets import to_offset_commits
from lakeward.operators.skew import with_window_aggregates, broadcast_if_small, previous
from lakeward.session import run_concurrently
from lakeward.sinks.logs import FolderLog, MessageLog
from lakeward.streaming.ordering import OrderedJob
from lakeward.streaming.runner import Batch, MessageJob


@dataclass(frozen=True, kw_only=True)
class CopyJob(MessageJob):
    """Copy every message to ``output`` unchanged.

    If ``progress`` is set, each partition's offset is committed to it under the consumer ``group``.
    """

    output: MessageLog
    progress: FolderLog | None = None
    group: str = "copy"

    def process(self, batch: Batch) -> None:
        self.output.append(batch.rows, batch.name)
        if self.progress:
            self.progress.append(to_offset_commits(batch.rows, self.group), batch.name)


@dataclass(frozen=True, kw_only=True)
class ForwardJob(MessageJob):
    """Republish envelopes as compact JSON with their fields rekeyed, without validating them.

    Payloads with no parseable envelope are written unchanged to ``dead_letters`` if it is set,
    and dropped otherwise.
    """

    output: MessageLog
    dead_letters: MessageLog | None = None
    rekey: Rekey = Rekey()
    salvage_passes: int = 1

    def process(self, batch: Batch) -> None:
        messages_df = batch.payloads.filter("payload IS NOT NULL")
        rewritten_df = envelopes.rewrite_envelopes(
            messages_df, self.rekey, self.salvage_passes
        )
        if self.dead_letters:
            rewritten_df = batch.scratch.save(rewritten_df).rows
            rejected_df = with_columns(
                rewritten_df.filter("NOT readable"), error_info=f"'{MALFORMED}'"
            )
            self.dead_letters.append(rejected_df.drop("readable"), batch.name)
        self.output.append(rewritten_df.filter("readable").drop("readable"), batch.name)


@dataclass(frozen=True, kw_only=True)
class DropResendsJob(OrderedJob):
    """Drop messages that duplicate a payload seen on their topic in the last ``within_seconds``.

    Payload digests are shuffled instead of the payloads. Only digests within each topic's
    deduplication window are kept as state between batches.
    """

    SCOPE = ("topic",)

    output: MessageLog
    within_seconds: int = 30

    def process(self, batch: Batch) -> None:
        lookback = f"INTERVAL {self.within_seconds:d} SECONDS"
        digests = batch.rows.filter("payload IS NOT NULL").selectExpr(
            *MESSAGE_ID_COLUMNS, "appended_at", "unhex(sha2(payload, 256)) AS digest"
        )
        digests = batch.scratch.save(union_all([digests, *batch.recall("recent")]))
        lagged_df = with_window_aggregates(
            with_columns(digests.rows, position=ARRIVAL_ORDER),
            ["topic", "digest"],
            "position",
            {"last_copy_at": previous("appended_at")},
            batch.scratch,
            digests.count,
        )
        duplicates_df = lagged_df.filter(
            f"appended_at <= last_copy_at + {lookback}"
        ).select(*MESSAGE_ID_COLUMNS)
        duplicates_df = broadcast_if_small(batch.scratch.save(duplicates_df))
        recent_df = digests.rows.filter(f"appended_at >= {batch.reached} - {lookback}")
        deduplicated_df = batch.rows.join(
            duplicates_df, list(MESSAGE_ID_COLUMNS), "left_anti"
        )
        run_concurrently(
            batch.spark,
            [
                partial(self.output.append, deduplicated_df, batch.name),
                partial(batch.remember, "recent", lambda: recent_df),
            ],
        )
