"""Plans for individual change feed stages: parsing, decoding, validation and re-encryption."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions import decoding
from lakeward.functions.cipher import FieldCipher
from lakeward.functions.decoding import member_text
from lakeward.jobs.feeds import CleanFeed, SplitFeed
from lakeward.operators import changelog, envelopes
from lakeward.operators.changelog import BY_NAME, DECODE_ERROR, IS_REJECTED
from lakeward.operators.envelopes import (
    AFTER_IMAGE,
    BEFORE_IMAGE,
    HEADER_SCHEMA,
    INSERT_IMAGE,
    MESSAGE_ID_COLUMNS,
)
from lakeward.operators.frames import with_columns
from lakeward.plans.lake import (
    CONTACTS,
    CUST_INFO,
    CUSTOMERS,
    DEVICES,
    FEED_CIPHER,
    FEEDS,
    LAKE_CIPHER,
    Lake,
    flat_device_columns,
)

PERSONAL_FIELDS = (
    "CUST_NAME;ID_ADDRESS;ID_ICCID;ID_TYPE;CUST_ADDRESS;CREATE_NOTE;CUST_LEVEL"
)

_IMAGE_ID = ("partition_id", "msg_offset", "image_no", "row_kind")
_CUST_ID_TEXT = f"{member_text('image', 'CUST_ID')} AS cust_id_text"
_HEADER_COLUMNS = {
    "op": "OP",
    "source_table": "TABLE",
    "op_scn": "OP_SCN",
    "transaction_id": "TRANSACTION_ID",
    "seq_id": "SEQ_ID",
    "op_time": "OP_TIME",
}
_IMAGES = {"insert": INSERT_IMAGE, "before": BEFORE_IMAGE, "after": AFTER_IMAGE}


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payload's parse status, header fields and field count per image."""
    return _summarize_envelopes(Lake(spark, folder).parsed())


def parse_lax_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``parse_envelopes``, but parse lax JSON losslessly before attempting repair."""
    return _summarize_envelopes(
        envelopes.parse_envelopes(Lake(spark, folder).payloads(), lax=True)
    )


def _summarize_envelopes(parsed: DataFrame) -> DataFrame:
    return parsed.filter("payload IS NOT NULL").selectExpr(
        *MESSAGE_ID_COLUMNS,
        "status",
        *(
            f"{envelopes.member(member)} AS {column}"
            for column, member in _HEADER_COLUMNS.items()
        ),
        *(
            f"{decoding.member_count(envelopes.image(member))} AS {name}_members"
            for name, member in _IMAGES.items()
        ),
    )


def repair_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of a single repair pass on each malformed payload."""
    malformed = repair_json_retries(spark, folder, retries=0)
    return malformed.selectExpr(
        *MESSAGE_ID_COLUMNS, "passes IS NOT NULL AS repaired", "text_out"
    )


def repair_json_retries(
    spark: SparkSession, folder: str, retries: int = 3
) -> DataFrame:
    """Repair malformed payloads with retries and report which pass, if any, fixed each one."""
    parsed = envelopes.parse_envelopes(
        Lake(spark, folder).payloads(), 1 + retries, keep=HEADER_SCHEMA
    )
    return parsed.filter("status != 'valid'").selectExpr(
        *MESSAGE_ID_COLUMNS, "passes", "text AS text_out"
    )


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as compact JSON without malformed messages, and summarize the output."""
    lake = Lake(spark, folder)
    output = lake.log("clean_feed")
    CleanFeed(source=lake.change_feed(), output=output, run_name="all").run(spark)
    return envelopes.parse_envelopes(
        output.read(spark), 0, keep=HEADER_SCHEMA
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        f"{envelopes.member('OP')} AS op",
        "size(json_object_keys(payload)) AS member_count",
        "payload AS payload_out",
    )


def expand_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each message into one untyped row per expected image, tagged with its row kind."""
    return changelog.expand_changelog(Lake(spark, folder).parsed()).selectExpr(
        "topic",
        *_IMAGE_ID,
        "image IS NOT NULL AS has_image",
        f"array_join(sort_array({decoding.member_names('image')}), ',') AS member_names",
        _CUST_ID_TEXT,
    )


def decode_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decode customer images to the table schema; all fields are null if decoding fails."""
    decoded = changelog.decode_changes(Lake(spark, folder).parsed(CUSTOMERS), CUSTOMERS)
    return decoded.selectExpr(*_IMAGE_ID, "row IS NOT NULL AS decoded", "row.*")


def decode_nested_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decode device images to the table schema, including binary, array and struct columns."""
    decoded = changelog.decode_changes(Lake(spark, folder).parsed(DEVICES), DEVICES)
    return decoded.selectExpr(
        *_IMAGE_ID, "row IS NOT NULL AS decoded", *flat_device_columns("row.")
    )


def validate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every change in the three feeds, marking it accepted or giving a rejection reason."""
    validated = changelog.validate_feeds(Lake(spark, folder).parsed(*FEEDS), FEEDS)
    return validated.select("topic", *_IMAGE_ID, "verdict")


def check_key(spark: SparkSession, folder: str) -> DataFrame:
    """Validate decoded inserts and update before-images, which require only a primary key."""
    return _drop_decode_errors(validate_changes(spark, folder)).filter(
        "row_kind IN ('+I', '-U')"
    )


def check_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Validate decoded deletes and update after-images, which must have no missing fields."""
    return _drop_decode_errors(validate_changes(spark, folder)).filter(
        "row_kind IN ('+U', '-D')"
    )


def validate_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Compare positional and name-based completeness checks on customer updates and deletes."""
    images = _drop_decode_errors(Lake(spark, folder).changelog(CUSTOMERS)).filter(
        "row_kind IN ('+U', '-D')"
    )
    by_name = changelog.verdict(CUST_INFO, "row_kind", "image", "row", BY_NAME)
    return images.selectExpr(
        "partition_id",
        "msg_offset",
        "row_kind",
        "verdict AS by_position",
        f"{by_name} AS by_name",
    )


def _drop_decode_errors(validated: DataFrame) -> DataFrame:
    return validated.filter(f"verdict != '{DECODE_ERROR}'")


def union_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rejected records with their failure ``stage`` and original payload."""
    validated = changelog.validate_feeds(Lake(spark, folder).parsed(*FEEDS), FEEDS)
    return validated.filter(IS_REJECTED).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "image_no",
        "IF(status = 'malformed', 'parse', 'validation') AS stage",
        "verdict AS error_info",
        "payload",
    )


def dead_letter_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feeds into accepted and rejected records, and read back the dead-letter topic."""
    lake = Lake(spark, folder)
    dead_letters = lake.log("dead_letters", topic="ingest_errors")
    outputs = {"accepted": lake.log("accepted"), "rejected": dead_letters}
    SplitFeed(
        source=lake.change_feed(*FEEDS), feeds=FEEDS, run_name="all", **outputs
    ).run(spark)
    return dead_letters.read(spark)


def route_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``dead_letter_sink`` records with source position, rejection reason and target table."""
    return dead_letter_sink(spark, folder).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "image_no",
        "error_info",
        "target_table",
        "op",
        "payload AS letter",
    )


def decrypt_fields(
    spark: SparkSession, folder: str, cipher: FieldCipher = FEED_CIPHER
) -> DataFrame:
    """Decrypt the protected fields of each contact image and count decryption failures."""
    images = changelog.expand_changelog(Lake(spark, folder).parsed(CONTACTS))
    ciphertext_exprs = {
        member.lower(): member_text("image", member) for member in cipher.members
    }
    decrypted = with_columns(
        images,
        **{name: cipher.decrypted(expr) for name, expr in ciphertext_exprs.items()},
    )
    failure_exprs = (
        f"int({expr} IS NOT NULL AND {name} IS NULL)"
        for name, expr in ciphertext_exprs.items()
    )
    return decrypted.filter("image IS NOT NULL").selectExpr(
        *_IMAGE_ID, *ciphertext_exprs, f"{' + '.join(failure_exprs)} AS failures"
    )


def encrypt_fields(
    spark: SparkSession,
    folder: str,
    cipher: FieldCipher = replace(LAKE_CIPHER, fields=PERSONAL_FIELDS),
) -> DataFrame:
    """Encrypt the PII fields of each customer image."""
    images = changelog.expand_changelog(Lake(spark, folder).parsed(CUSTOMERS))
    ciphertext_exprs = (
        f"{cipher.encrypted(member_text('image', m))} AS {m.lower()}"
        for m in cipher.members
    )
    return images.filter("image IS NOT NULL").selectExpr(
        *_IMAGE_ID, _CUST_ID_TEXT, *ciphertext_exprs
    )
