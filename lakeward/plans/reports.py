"""Operational audits, estimates and models for the data lake."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.decoding import member_text
from lakeward.functions.sql import timestamp_literal
from lakeward.operators import (
    audits,
    changelog,
    estimates,
    graphs,
    history,
    merge,
    snapshots,
)
from lakeward.operators.changelog import IS_EFFECTIVE
from lakeward.operators.damage import damage_clusters
from lakeward.operators.dead_letters import sample_rejects
from lakeward.operators.forecast import forecast_volume
from lakeward.operators.frames import repartition_if_small, union_all
from lakeward.operators.repair.suggestions import suggest_matches
from lakeward.plans.lake import (
    CONTACTS,
    CUST_CONTACTS,
    CUST_INFO,
    CUSTOMERS,
    DEVICES,
    FEED_CIPHER,
    FEEDS,
    LAKE_CIPHER,
    Lake,
)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report row image fields per topic to detect source columns missing from the lake."""
    return audits.schema_drift(Lake(spark, folder).parsed(*FEEDS), FEEDS)


def decode_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each column's raw values fail to decode, before decryption."""
    return audits.decode_error_profile(Lake(spark, folder).parsed(*FEEDS), FEEDS)


def daily_feed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Count skipped, accepted and rejected messages per topic and day, with rejection reasons."""
    return audits.count_daily_outcomes(Lake(spark, folder).parsed(*FEEDS), FEEDS)


def cipher_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count plaintext, corrupt and encrypted (per key) contact values in the lake and the feed."""
    lake = Lake(spark, folder)
    images = changelog.expand_changelog(lake.parsed(CONTACTS)).filter(
        "image IS NOT NULL"
    )
    members = {member.lower(): member for member in LAKE_CIPHER.members}
    stored = repartition_if_small(lake.stored(CUST_CONTACTS), *CUST_CONTACTS.key)
    sources = {
        "lake": (stored, {column: column for column in members}),
        "feed": (
            images,
            {column: member_text("image", m) for column, m in members.items()},
        ),
    }
    ciphers = {"feed_key": FEED_CIPHER, "lake_key": LAKE_CIPHER}
    return union_all(
        audits.count_values_by_cipher(rows, fields, ciphers).selectExpr(
            f"'{source}' AS place", "*"
        )
        for source, (rows, fields) in sources.items()
    )


def reconcile_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers that differ between the first snapshot and the lake as of that snapshot."""
    lake = Lake(spark, folder)
    runs = lake.dump_runs(CUST_INFO)[:1]
    dumps = lake.dumps(runs)
    lines = snapshots.validate_lines(
        dumps.read(spark), dumps.field_lists(spark), CUST_INFO
    )
    snapshot = merge.latest_changes(lines.filter(IS_EFFECTIVE), CUST_INFO).select(
        "row.*"
    )
    if not runs:
        return snapshots.reconcile(snapshot, snapshot, CUST_INFO)
    prior_changes = lake.changes(CUSTOMERS).filter(
        f"appended_at < {timestamp_literal(runs[0].dumped_at)}"
    )
    lake_rows = merge.apply_changes(lake.stored(CUST_INFO), prior_changes, CUST_INFO)
    return snapshots.reconcile(snapshot, lake_rows, CUST_INFO)


def stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers last written by a late or redelivered change, and the changes to replay."""
    return history.find_stale_overwrites(
        Lake(spark, folder).changelog(CUSTOMERS), CUST_INFO
    )


def before_image_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer before-images that conflict with the stored row at their arrival time."""
    lake = Lake(spark, folder)
    stored = lake.stored(CUST_INFO)
    changes = lake.changelog(CUSTOMERS)
    return lake.finished(
        history.audit_before_images(stored, changes, CUST_INFO, lake.scratch)
    )


def wiped_columns_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find accepted customer updates that nulled existing values by omitting their columns."""
    lake = Lake(spark, folder)
    stored = lake.stored(CUST_INFO)
    changes = lake.changelog(CUSTOMERS)
    return lake.finished(
        history.audit_wiped_columns(stored, changes, CUST_INFO, lake.scratch)
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report contacts and devices with no parent customer after applying all feeds, and why."""
    lake = Lake(spark, folder)
    children = {
        feed.spec.name: merge.apply_changes(
            lake.stored(feed.spec), lake.changes(feed), feed.spec
        )
        for feed in (CONTACTS, DEVICES)
    }
    # A missing customer counts as deleted if and only if its latest change was a delete.
    customers = merge.join_before_and_after(
        lake.stored(CUST_INFO), lake.changes(CUSTOMERS), CUST_INFO
    )
    parents = customers.selectExpr(
        *merge.aliased_key_columns(CUST_INFO), "row_kind <=> '-D' AS deleted"
    )
    return audits.count_orphans(children, parents, "cust_id")


def replay_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Split transactions into groups that share no rows and can be replayed in parallel."""
    lake = Lake(spark, folder)
    validated = changelog.validate_feeds(lake.parsed(*FEEDS), FEEDS)
    return lake.finished(graphs.replay_groups(validated, lake.scratch))


def sample_dead_letters(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Return an unbiased, deterministic sample of rejected messages per topic and reason."""
    lake = Lake(spark, folder)
    validated = changelog.validate_feeds(lake.parsed(*FEEDS), FEEDS)
    return lake.finished(sample_rejects(validated, size, lake.scratch))


def cluster_malformed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster unrecoverable payloads from all topics by corruption pattern, with an example each."""
    return damage_clusters(Lake(spark, folder).payloads())


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers changed by each feed, per day and overall, to size merges."""
    return estimates.estimate_changed_keys(Lake(spark, folder).messages(*FEEDS))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that make up at least 1% of a feed and would overload a partition or writer."""
    return estimates.find_hot_keys(Lake(spark, folder).messages(*FEEDS))


def approx_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the lag from source commit to arrival, per topic and day."""
    return estimates.estimate_lag_percentiles(Lake(spark, folder).payloads(*FEEDS))


def approx_lookup_selectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the selectivity of each non-key customer column or column pair as a lookup key."""
    columns = [column for column in CUST_INFO.columns if column not in CUST_INFO.key]
    customers = repartition_if_small(
        Lake(spark, folder).stored(CUST_INFO), *CUST_INFO.key
    )
    return estimates.estimate_lookup_selectivity(customers, columns)


def suggest_repair_match(
    spark: SparkSession, folder: str, held_out_from: datetime = datetime(2024, 5, 4)
) -> DataFrame:
    """Suggest a customer for each unmatched dead letter, using a model trained on past reviews."""
    lake = Lake(spark, folder)
    suggestions = suggest_matches(
        lake.letters(),
        lake.stored(CUST_INFO),
        CUST_INFO,
        lake.read("repair_reviews"),
        held_out_from,
        lake.scratch,
    )
    return lake.finished(suggestions)


def forecast_feed_volume(
    spark: SparkSession,
    folder: str,
    day: date = date(2024, 5, 12),
    training_days: int = 6,
) -> DataFrame:
    """Return predicted and actual hourly message counts for each feed on the given day."""
    topics = [feed.topic for feed in FEEDS]
    return forecast_volume(Lake(spark, folder).messages(), topics, day, training_days)
