"""Look up and repair incomplete change records from a dead-letter log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.decoding import member_count
from lakeward.functions.sql import first_matching_label
from lakeward.operators import envelopes
from lakeward.operators.repair import bulk, lookup
from lakeward.plans.lake import CUST_CONTACTS, CUST_INFO, CUSTOMERS, FEEDS, Lake
from lakeward.session import run_concurrently
from lakeward.sinks.tables import FOLD_SHARE
from lakeward.sources.logs import StoredLog
from lakeward.spec import TableSpec
from lakeward.streaming.ingest import IngestJob
from lakeward.streaming.repair import RepairJob
from lakeward.streaming.runner import run_until_caught_up

_LETTER_ID = ("partition_id", "msg_offset")
_ALL_TABLES = tuple(feed.spec for feed in FEEDS)
_PASSPORT_HOLDERS = (
    '{"ID_TYPE":"PASSPORT","CUST_LEVEL":"3","IS_ACTIVE":"TRUE","CREATE_NOTE":null}'
)


def select_repairable(spark: SparkSession, folder: str) -> DataFrame:
    """Return dead-lettered incomplete updates and deletes with their image field counts."""
    return (
        Lake(spark, folder)
        .letters()
        .filter("repairable")
        .selectExpr(
            *_LETTER_ID,
            "op",
            "target_table",
            "old_member",
            f"{member_count('old_image')} AS old_members",
            f"{member_count('new_image')} AS new_members",
        )
    )


def scan_matching(
    spark: SparkSession, folder: str, image: str = _PASSPORT_HOLDERS
) -> DataFrame:
    """Return the customers matching a partial row image, given as JSON."""
    return lookup.scan_matching(Lake(spark, folder).stored(CUST_INFO), CUST_INFO, image)


def count_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows matching each repairable dead letter, or report why the lookup failed."""
    lake = Lake(spark, folder)
    matches = _count_letter_matches(lake).select(
        *_LETTER_ID, "target_table", "status", "match_count"
    )
    return lake.finished(matches)


def lookup_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lookup column sets used by dead letters and how often each matches uniquely."""
    lake = Lake(spark, folder)
    return lake.finished(bulk.summarize_lookup_shapes(_count_letter_matches(lake)))


def _count_letter_matches(lake: Lake) -> DataFrame:
    tables = [(spec, lake.stored(spec)) for spec in _ALL_TABLES]
    return bulk.count_matches(lake.letters(), tables, lake.scratch)


def lookup_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full stored customer row for each dead letter with a unique match."""
    lake = Lake(spark, folder)
    matches = bulk.find_unique_matches(
        lake.letters(), lake.stored(CUST_INFO), CUST_INFO, lake.scratch
    )
    return lake.finished(
        matches.rows.select(*_LETTER_ID, "op", "matched_on", "stored.*")
    )


def repair_to_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Build full changelog rows from customer dead letters without modifying the table."""
    lake = Lake(spark, folder)
    repaired = bulk.build_repaired_changelog(
        lake.letters(), lake.stored(CUST_INFO), CUST_INFO, lake.scratch
    )
    return lake.finished(repaired.select(*_LETTER_ID, "row_kind", "row.*"))


def repair_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply at most one patch per customer in a single bulk pass and write the result."""
    lake = Lake(spark, folder)
    rows = bulk.patch_rows(
        lake.letters(), lake.stored(CUST_INFO), CUST_INFO, lake.scratch
    )
    return lake.written(rows, CUST_INFO)


def repair_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Remove contacts uniquely matched by a keyless delete and write the result."""
    lake = Lake(spark, folder)
    rows = bulk.delete_rows(
        lake.letters(), lake.stored(CUST_CONTACTS), CUST_CONTACTS, lake.scratch
    )
    return lake.written(rows, CUST_CONTACTS)


def repair_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers after processing all dead letters, with each seeing earlier repairs."""
    return _run_repair_job(Lake(spark, folder), CUST_INFO).tables[0].read()


def repair_encrypted_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return contacts after processing all dead letters, comparing and storing ciphertext as is."""
    return _run_repair_job(Lake(spark, folder), CUST_CONTACTS).tables[0].read()


def repair_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Repair all three tables from one stream and return the outcome of each dead letter."""
    outcomes = _run_repair_job(Lake(spark, folder), *_ALL_TABLES).outcomes.read(spark)
    return outcomes.select(*_LETTER_ID, "target_table", "outcome", "row_key")


def escalate_unrepaired(spark: SparkSession, folder: str) -> DataFrame:
    """Repair all three tables and return the dead letters published for manual review."""
    published = _run_repair_job(Lake(spark, folder), *_ALL_TABLES).escalations.read(
        spark
    )
    return envelopes.parse_envelopes(
        published, 0, keep=envelopes.HEADER_SCHEMA
    ).selectExpr(
        *_LETTER_ID,
        "outcome",
        f"{envelopes.member('OP')} AS op",
        f"{envelopes.member('TRANSACTION_ID')} AS transaction_id",
        "payload AS payload_out",
    )


def retry_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Retry failures until none succeeds and return each customer dead letter's final outcome."""
    outcomes = _run_repair_job(
        Lake(spark, folder), CUST_INFO, retry=True
    ).outcomes.read(spark)
    customer_outcomes = outcomes.filter(f"target_table = '{CUST_INFO.name}'")
    return customer_outcomes.select(*_LETTER_ID, "outcome", "repaired_in_pass")


def _run_repair_job(lake: Lake, *specs: TableSpec, retry: bool = False) -> RepairJob:
    """Run a repair job on the given tables until it catches up.

    Partitioned tables compact every batch so a moved row leaves its old partition immediately.
    """
    thresholds = (0 if spec.partition_columns else FOLD_SHARE for spec in specs)
    table_factories = (
        partial(lake.new_table, spec, fold_share=t)
        for spec, t in zip(specs, thresholds)
    )
    job = RepairJob(
        source=lake.error_feed(),
        tables=run_concurrently(lake.spark, table_factories),
        other_tables=[spec.name for spec in _ALL_TABLES if spec not in specs],
        escalations=lake.log("escalations", topic="repair_errors"),
        outcomes=lake.log("outcomes"),
        checkpoint=lake.output("repair_checkpoint"),
        retry=retry,
    )
    job.catch_up(lake.spark)
    return job


def ingest_then_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the customer feed, repair its rejected records and return the resulting table."""
    return _run_ingest_then_repair(Lake(spark, folder), "change_feed")


def repair_patch_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``ingest_then_repair``, for a week in which the source logs mostly partial updates."""
    return _run_ingest_then_repair(Lake(spark, folder), "patch_feed")


def _run_ingest_then_repair(lake: Lake, log_name: str) -> DataFrame:
    ingest, repair = _build_ingest_and_repair_jobs(lake, log_name)
    ingest.catch_up(lake.spark)
    repair.catch_up(lake.spark)
    return repair.tables[0].read()


def ingest_with_live_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest and repair concurrently and return the customer table.

    The ``written_by`` column identifies the last writer of each row.
    """
    ingest, repair = _build_ingest_and_repair_jobs(Lake(spark, folder), "change_feed")
    run_until_caught_up(spark, [ingest, repair])
    writers = [("repair", "_stamp.revision > 0"), ("ingest", "_stamp IS NOT NULL")]
    written_by = first_matching_label(writers, "'stored'")
    rows = repair.tables[0].read(stamps=True)
    return rows.selectExpr(*CUST_INFO.columns, f"{written_by} AS written_by")


def _build_ingest_and_repair_jobs(
    lake: Lake, log_name: str
) -> tuple[IngestJob, RepairJob]:
    ingest = lake.ingest_job(
        CUSTOMERS, source=StoredLog(lake.input(log_name), [CUSTOMERS.topic])
    )
    repair = RepairJob(
        source=StoredLog(ingest.dead_letters.path),
        tables=[ingest.routes[0].table],
        escalations=lake.log("escalations", topic="repair_errors"),
        checkpoint=lake.output("repair_checkpoint"),
    )
    return ingest, repair
