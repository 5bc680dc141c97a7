"""Plans for streaming ingestion of the change feed and for loading snapshot dumps."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.decoding import member_text
from lakeward.functions.sql import literal
from lakeward.jobs.redrive import Redrive
from lakeward.jobs.snapshot import SnapshotLoad
from lakeward.operators import snapshots
from lakeward.operators.changelog import Feed
from lakeward.operators.envelopes import ARRIVAL_ORDER
from lakeward.operators.frames import with_columns, sum_metrics_by_key, union_all
from lakeward.operators.offsets import StartPosition
from lakeward.plans.lake import (
    CONTACTS,
    CUST_CONTACTS,
    CUST_INFO,
    CUSTOMERS,
    DEVICES,
    FEEDS,
    Lake,
    flat_device_columns,
)
from lakeward.sinks.catalog import ORDER_PROPERTY, REQUIRED_PROPERTY, CatalogTable
from lakeward.sinks.tables import ParquetTable
from lakeward.sources.logs import StoredLog
from lakeward.streaming.ingest import PROGRESS_SCHEMA, Route
from lakeward.streaming.snapshots import BootstrapJob
from lakeward.streaming.views import CommitDeltasJob, ControlTotalsJob

_LINE_PLAN_COLUMNS = {
    "LineId": "bigint NOT NULL",
    "Region": "string",
    "shardNo": "int",
    "CustId": "bigint",
    "PlanCode": "string",
    "MonthlyFee": "decimal(8,2)",
    "Roaming": "boolean",
    "ChangedAt": "timestamp_ntz",
    "Remark": "string",
}


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full customer feed into the customer table and return its rows."""
    return _run_ingest(Lake(spark, folder), CUSTOMERS).read()


def ingest_encrypted_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the contact feed, re-encrypting it from the source passphrase to the lake's."""
    return _run_ingest(Lake(spark, folder), CONTACTS).read()


def ingest_nested_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the device feed and return flattened rows. The table keeps its nested types."""
    return (
        _run_ingest(Lake(spark, folder), DEVICES)
        .read()
        .selectExpr(*flat_device_columns())
    )


def ingest_partition_from_offset(
    spark: SparkSession,
    folder: str,
    partition: int = 0,
    start: StartPosition = StartPosition("offsets", offset=1020),
) -> DataFrame:
    """Replay one customer feed partition; ``last_offset`` is the offset of a row's last change."""
    lake = Lake(spark, folder)
    source = lake.change_feed(CUSTOMERS, partition=partition, start=start)
    rows = _run_ingest(lake, CUSTOMERS, source=source, order="offset").read(stamps=True)
    return rows.selectExpr(*CUST_INFO.columns, "_stamp.position[0] AS last_offset")


def apply_in_source_order(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customers in source order so late or duplicate changes never overwrite newer ones."""
    rows = _run_ingest(Lake(spark, folder), CUSTOMERS, order="source").read(stamps=True)
    return rows.selectExpr(*CUST_INFO.columns, "_stamp.position[0] AS op_scn")


def _run_ingest(lake: Lake, feed: Feed, **options: Any) -> ParquetTable:
    job = lake.ingest_job(feed, **options)
    job.catch_up(lake.spark)
    return job.routes[0].table


def ingest_catalog_table(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    write_tasks: int | None = None,
) -> DataFrame:
    """Ingest the billing system's lax, mixed-case JSON feed into a catalog table of price plans.

    The table is resolved by ``name`` alone. If no name is given, an empty table is created first.
    """
    lake = Lake(spark, folder)
    num_tasks = write_tasks or spark.sparkContext.defaultParallelism
    table = CatalogTable(
        spark, name or _create_line_plans_table(lake), write_tasks=num_tasks
    )
    source = StoredLog(lake.input("lax_feed"), ["line_plans"])
    job = lake.ingest_job(
        source=source, routes=[Route("line_plans", table)], lax_json=True
    )
    job.catch_up(spark)
    return table.read().toDF(
        *(re.sub(r"\B(?=[A-Z])", "_", c).lower() for c in table.spec.columns)
    )


def _create_line_plans_table(lake: Lake) -> str:
    name = f"line_plans_{uuid.uuid4().hex}"
    columns = ", ".join(
        f"{column} {data_type}" for column, data_type in _LINE_PLAN_COLUMNS.items()
    )
    lake.spark.sql(
        f"""CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (Region, shardNo)
        LOCATION {literal(lake.output("line_plans"))}
        TBLPROPERTIES ('{REQUIRED_PROPERTY}' = 'LineId',
            '{ORDER_PROPERTY}' = '{",".join(_LINE_PLAN_COLUMNS)}')"""
    )
    return name


def redrive_after_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the customer feed, add a column to the table, then redrive the dead letters."""
    lake = Lake(spark, folder)
    job = lake.ingest_job(CUSTOMERS)
    job.catch_up(spark)
    table = job.routes[0].table
    Redrive(
        table=table,
        topic=CUSTOMERS.topic,
        dead_letters=job.dead_letters,
        column="loyalty_tier",
        column_type="string",
        still_rejected=lake.log("still_rejected"),
    ).run(spark)
    # A row was redriven if the change that produced it was rejected in the first run.
    dead_letters = job.dead_letters.read(spark).filter("op != 'U' OR image_no = 1")
    rejected = dead_letters.selectExpr(
        f"{ARRIVAL_ORDER} AS position", "true AS redriven"
    )
    rows = with_columns(table.read(stamps=True), position="_stamp.position")
    changed = rows.filter("position IS NOT NULL").join(rejected, "position", "left")
    flagged = union_all([changed, rows.filter("position IS NULL")])
    return flagged.selectExpr(*table.spec.columns, "redriven IS TRUE AS redriven")


def ingest_all_topics(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Ingest all feeds in one stream and return ingestion metrics and row counts per table."""
    lake = Lake(spark, folder)
    job = lake.ingest_job(*feeds, progress=lake.log("progress"))
    job.catch_up(spark)
    progress = job.progress.read(spark, PROGRESS_SCHEMA)
    metric_dfs = []
    for route in job.routes:
        name_expr = f"{literal(route.table.spec.name)} AS table_name"
        metric_dfs += [
            spark.sql(f"SELECT {name_expr}"),
            progress.filter(f"topic = {literal(route.topic)}").selectExpr(
                name_expr, "*"
            ),
            lake.stored(route.table.spec).selectExpr(name_expr, "1L AS rows_before"),
            route.table.read().selectExpr(name_expr, "1L AS rows_after"),
        ]
    metrics = (
        "messages",
        "upserts",
        "deletes",
        "dead_letters",
        "rows_before",
        "rows_after",
    )
    return sum_metrics_by_key(metric_dfs, ["table_name"], metrics)


def stream_commit_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers inserted, updated or deleted in each ten-second window of the feed."""
    lake = Lake(spark, folder)
    job = lake.ingest_job(CUSTOMERS, kind=CommitDeltasJob, report=lake.output("deltas"))
    job.catch_up(spark)
    return job.result(spark).selectExpr(
        "commit_start",
        "cust_id",
        "change_kind",
        "changes",
        "old.balance AS old_balance",
        "new.balance AS new_balance",
    )


def stream_level_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain customer counts, active counts and total balances per level during ingestion."""
    lake = Lake(spark, folder)
    job = lake.ingest_job(
        CUSTOMERS,
        kind=ControlTotalsJob,
        report=lake.output("totals"),
        group_by=["cust_level"],
        sums={"active_customers": "int(is_active)", "balance_sum": "balance"},
    )
    job.catch_up(spark)
    return job.result(spark).withColumnRenamed("row_count", "customers")


def snapshot_to_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each customer dump line to an insert message and extract selected fields as text."""
    lake = Lake(spark, folder)
    dumps = lake.dumps(lake.dump_runs(CUST_INFO))
    output_fields = {
        "cust_id_text": "CUST_ID",
        "cust_name": "CUST_NAME",
        "balance_text": "BALANCE",
        "cust_address": "CUST_ADDRESS",
    }
    return snapshots.lines_to_images(
        dumps.read(spark), dumps.field_lists(spark)
    ).selectExpr(
        *snapshots.LINE_ID,
        "image IS NULL AS short_line",
        f"{snapshots.insert_message_expr()} AS payload_out",
        *(
            f"{member_text('image', member)} AS {column}"
            for column, member in output_fields.items()
        ),
    )


def load_encrypted_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the contact dumps, re-encrypted with the lake passphrase, and return the table."""
    return _load_contacts_snapshot(Lake(spark, folder)).table.read()


def forward_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Load the contact dumps and return the re-encrypted inserts published for downstream consumers."""
    return _load_contacts_snapshot(Lake(spark, folder)).forward.read(spark)


def _load_contacts_snapshot(lake: Lake) -> SnapshotLoad:
    job = SnapshotLoad(
        source=lake.dumps(lake.dump_runs(CUST_CONTACTS)),
        table=lake.new_table(CUST_CONTACTS),
        dead_letters=lake.log("rejected_lines"),
        forward=lake.log("inserts", topic="contacts_snapshot"),
        rekey=CONTACTS.rekey,
    )
    job.run(lake.spark)
    return job


def bootstrap_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the customer table from its first dump, then stream from the dump's timestamp."""
    lake = Lake(spark, folder)
    bootstrap_runs = lake.dump_runs(CUST_INFO)[:1]
    start = (
        StartPosition("timestamp", timestamp=bootstrap_runs[0].dumped_at)
        if bootstrap_runs
        else StartPosition()
    )
    table = lake.new_table(CUST_INFO, empty=True)
    dead_letters = lake.log("dead_letters")
    job = lake.ingest_job(
        kind=BootstrapJob,
        source=lake.change_feed(CUSTOMERS, start=start),
        routes=[Route(CUSTOMERS.topic, table)],
        dead_letters=dead_letters,
        load=SnapshotLoad(
            source=lake.dumps(bootstrap_runs), table=table, dead_letters=dead_letters
        ),
    )
    job.catch_up(spark)
    origin = "IF(_stamp.is_change, 'feed', 'dump')"
    return table.read(stamps=True).selectExpr(*CUST_INFO.columns, f"{origin} AS origin")
