"""Plans for reading, relaying and monitoring the message log."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.decoding import member_text
from lakeward.operators import envelopes, offsets
from lakeward.operators.envelopes import (
    AFTER_IMAGE,
    BEFORE_IMAGE,
    INSERT_IMAGE,
    MESSAGE_ID_COLUMNS,
)
from lakeward.operators.frames import with_columns
from lakeward.operators.offsets import START_MODES, StartPosition
from lakeward.plans.lake import CONTACTS, CUSTOMERS, FEEDS, Lake
from lakeward.sources.logs import MESSAGE_SCHEMA, StoredLog
from lakeward.streaming import monitors
from lakeward.streaming.relay import CopyJob, DropResendsJob, ForwardJob
from lakeward.streaming.runner import MessageJob

INGEST_GROUP = "lake_ingest"
REPLAY_TIME = datetime(2024, 5, 9, 12)
REPLAY_OFFSET = 1020


def read_partition(spark: SparkSession, folder: str, partition: int = 0) -> DataFrame:
    """Read the messages from one assigned partition of the customer topic."""
    return Lake(spark, folder).change_feed(CUSTOMERS, partition=partition).read(spark)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages from all partitions of the customer topic."""
    return Lake(spark, folder).messages(CUSTOMERS)


def start_from(
    spark: SparkSession,
    folder: str,
    start: StartPosition = StartPosition("timestamp", timestamp=REPLAY_TIME),
) -> DataFrame:
    """Read all topics from the given start position."""
    return Lake(spark, folder).change_feed(start=start).read(spark)


def resolve_start_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the starting offset and backlog size for each start mode and partition."""
    lake = Lake(spark, folder)
    messages = lake.messages()
    start_offsets = offsets.start_offsets(
        messages, [_build_start_position(lake, mode) for mode in START_MODES]
    )
    return lake.finished(
        offsets.with_backlog(messages, start_offsets, lake.scratch).drop(
            "oldest_waiting"
        )
    )


def _build_start_position(lake: Lake, mode: str) -> StartPosition:
    return StartPosition(
        mode, REPLAY_TIME, REPLAY_OFFSET, INGEST_GROUP, lake.input("offset_commits")
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each consumer group's lag for every partition of its topics."""
    lake = Lake(spark, folder)
    commits = lake.read("offset_commits")
    return lake.finished(offsets.consumer_lag(lake.messages(), commits, lake.scratch))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from the log, which may indicate message loss."""
    return offsets.offset_gaps(Lake(spark, folder).messages())


def resume_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Resume consuming the three table topics from the ingest group's committed offsets."""
    lake = Lake(spark, folder)
    source = lake.change_feed(
        *FEEDS, start=_build_start_position(lake, "committedoffsets")
    )
    outputs = {"output": lake.log("delivered"), "progress": lake.log("progress")}
    job = _run_job(lake, CopyJob, source, group=INGEST_GROUP, **outputs)
    return job.output.read(spark, MESSAGE_SCHEMA)


def forward_rekeyed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the contact feed re-encrypted with the lake passphrase and return the written fields."""
    lake = Lake(spark, folder)
    job = _run_job(
        lake,
        ForwardJob,
        lake.change_feed(CONTACTS),
        output=lake.log("forwarded", topic="contacts_rekeyed"),
        dead_letters=lake.log("dead_letters"),
        rekey=CONTACTS.rekey,
    )
    forwarded = with_columns(
        envelopes.parse_envelopes(job.output.read(spark), salvage_passes=0),
        old=envelopes.image(BEFORE_IMAGE),
        new=f"coalesce({envelopes.image(AFTER_IMAGE)}, {envelopes.image(INSERT_IMAGE)})",
    )
    field_exprs = (
        f"{member_text(image_column, f'CONTACT_{name.upper()}')} AS {image_column}_{name}"
        for image_column in ("old", "new")
        for name in ("name", "value")
    )
    return forwarded.selectExpr(
        "partition_id",
        "msg_offset",
        "out_topic",
        "out_partition",
        "payload AS payload_out",
        *field_exprs,
    )


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate messages that are resent within 30 seconds of each other."""
    lake = Lake(spark, folder)
    job = _run_job(lake, DropResendsJob, lake.change_feed(), output=lake.log("kept"))
    return job.output.read(spark, MESSAGE_SCHEMA).drop("payload")


def stream_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect changes that arrive more than one second out of source order within their partition."""
    lake = Lake(spark, folder)
    job = _run_job(
        lake, monitors.LateChangesJob, lake.change_feed(*FEEDS), output=lake.log("late")
    )
    return job.output.read(spark).select(
        *MESSAGE_ID_COLUMNS, "op_time", "newest_before", "seconds_late"
    )


def stream_feed_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Report each partition stall longer than ten minutes and the message burst that followed."""
    lake = Lake(spark, folder)
    return _run_report_job(lake, monitors.StallsJob, lake.change_feed())


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserts, updates and deletes per table in five-second event-time windows."""
    lake = Lake(spark, folder)
    return _run_report_job(lake, monitors.WindowCountsJob, lake.change_feed(*FEEDS))


def stream_reject_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected messages per table and hour, alerting when the rate exceeds 20 percent."""
    lake = Lake(spark, folder)
    return _run_report_job(
        lake, monitors.RejectAlertsJob, lake.change_feed(*FEEDS), feeds=FEEDS
    )


def stream_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Reassemble source transactions across all topics and flag those with sequence gaps."""
    lake = Lake(spark, folder)
    return _run_report_job(lake, monitors.TransactionsJob, lake.change_feed(*FEEDS))


def _run_job(
    lake: Lake, kind: type[MessageJob], source: StoredLog, **options: Any
) -> Any:
    job = kind(source=source, checkpoint=lake.output("checkpoint"), **options)
    job.catch_up(lake.spark)
    return job


def _run_report_job(
    lake: Lake, kind: type[monitors.ReportJob], source: StoredLog, **options: Any
) -> DataFrame:
    return _run_job(lake, kind, source, report=lake.output("report"), **options).result(
        lake.spark
    )
