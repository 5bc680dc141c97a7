"""Plans for batch merging the stored change feed into the lake's tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.cipher import Rekey
from lakeward.functions.sql import first_matching_label, timestamp_literal
from lakeward.jobs.tables import Backfill, BuildHistory, DailyMerge, rotate_key
from lakeward.operators import changelog, graphs, merge
from lakeward.operators.changelog import IS_EFFECTIVE, Feed
from lakeward.operators.envelopes import ARRIVAL_ORDER
from lakeward.operators.frames import with_columns
from lakeward.plans.lake import (
    CONTACTS,
    CUST_CONTACTS,
    CUST_INFO,
    CUSTOMERS,
    FEEDS,
    LAKE_CIPHER,
    NEXT_CIPHER,
    Lake,
)
from lakeward.sinks.tables import ParquetTable


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest accepted change per key in the three feeds, keeping deletes as tombstones."""
    validated = changelog.validate_feeds(Lake(spark, folder).parsed(*FEEDS), FEEDS)
    return merge.compact_changelog(validated.filter(IS_EFFECTIVE), ARRIVAL_ORDER)


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the customer table in one commit; ``origin`` records where each row came from."""
    lake = Lake(spark, folder)
    origin = first_matching_label(
        [("stored", "row_kind IS NULL"), ("added", "stored IS NULL")], "'replaced'"
    )
    merged = merge.apply_changes(
        lake.stored(CUST_INFO), lake.changes(CUSTOMERS), CUST_INFO, origin=origin
    )
    return lake.written(merged, CUST_INFO)


def upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored contact feed into a Parquet table partitioned by region."""
    lake = Lake(spark, folder)
    job = Backfill(**_feed_settings(lake, CONTACTS))
    job.run(spark)
    return job.table.read()


def _feed_settings(lake: Lake, feed: Feed) -> dict[str, Any]:
    source = lake.change_feed(feed)
    table = lake.new_table(feed.spec)
    return {"source": source, "topic": feed.topic, "table": table, "rekey": feed.rekey}


def apply_key_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the contact table, deleting the old row when an update changes the primary key."""
    lake = Lake(spark, folder)
    changes = lake.changes(CONTACTS, delete_old_keys=True)
    merged = merge.apply_changes(lake.stored(CUST_CONTACTS), changes, CUST_CONTACTS)
    return lake.written(merged, CUST_CONTACTS)


def apply_partial_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the customer table, treating every update with a non-null key as a partial update."""
    lake = Lake(spark, folder)
    decoded = changelog.decode_changes(lake.parsed(CUSTOMERS), CUSTOMERS)
    keyed_changes = decoded.filter("row_kind != '-U' AND row.cust_id IS NOT NULL")
    patched = merge.apply_patches(
        lake.stored(CUST_INFO),
        with_columns(keyed_changes, position=ARRIVAL_ORDER),
        CUST_INFO,
    )
    return lake.written(patched, CUST_INFO)


def upsert_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge contact changes in daily batches and report their effect per day and region."""
    lake = Lake(spark, folder)
    job = DailyMerge(
        **_feed_settings(lake, CONTACTS), report=lake.log("effects"), run_name="all"
    )
    job.run(spark)
    return job.report.read(spark)


def table_as_of(
    spark: SparkSession, folder: str, time: datetime = datetime(2024, 5, 10, 10)
) -> DataFrame:
    """Return customers as of ``time`` (exclusive), with the arrival time of each row's last change."""
    lake = Lake(spark, folder)
    prior_changes = lake.changes(CUSTOMERS).filter(
        f"appended_at < {timestamp_literal(time)}"
    )
    return merge.apply_changes(
        lake.stored(CUST_INFO), prior_changes, CUST_INFO, written_at="appended_at"
    )


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write an SCD Type 2 customer history with each version's validity period in the lake."""
    lake = Lake(spark, folder)
    job = BuildHistory(**_feed_settings(lake, CUSTOMERS), output=lake.output("history"))
    job.run(spark)
    return ParquetTable(spark, job.output).read()


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the customer feed to the minimal equivalent set of inserts, updates and deletes."""
    lake = Lake(spark, folder)
    return merge.net_changes(lake.stored(CUST_INFO), lake.changes(CUSTOMERS), CUST_INFO)


def key_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each customer ID change to the customer's final ID."""
    lake = Lake(spark, folder)
    validated = changelog.validate_messages(lake.parsed(CUSTOMERS), [CUSTOMERS])
    return lake.finished(graphs.key_lineage(validated, CUST_INFO, lake.scratch))


def rotate_table_key(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encrypt contacts with the next passphrase; ``failures`` counts undecryptable values per row."""
    lake = Lake(spark, folder)
    spec = replace(
        CUST_CONTACTS, schema=CUST_CONTACTS.row_type.add("failures", "integer")
    )
    target = lake.new_table(spec, empty=True)
    rekey = Rekey(LAKE_CIPHER, NEXT_CIPHER)
    rotate_key(
        lake.stored(CUST_CONTACTS), target, rekey, lake.log("quarantine"), "rotation"
    )
    return target.read()
