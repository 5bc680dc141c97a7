"""Convert change envelopes into a typed and validated changelog.

A changelog row is one image of a message, tagged in ``row_kind``: ``+I`` for an insert, ``-U``
and ``+U`` for the before and after image of an update, ``-D`` for a delete. Both sides are decoded
and validated in the same row, as the structs ``old`` and ``new``, before being exploded. Rules
that span an update therefore need no shuffle, and neither does anything else in this module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import decoding, documents
from lakeward.functions.cipher import Rekey
from lakeward.functions.sql import (
    any_of,
    fields,
    first_matching_label,
    join_as_text,
    let,
    literal,
    literals,
    named_struct,
)
from lakeward.operators import envelopes
from lakeward.operators.envelopes import AFTER_IMAGE, BEFORE_IMAGE, INSERT_IMAGE
from lakeward.operators.frames import with_columns, expand_struct
from lakeward.spec import TableSpec

ACCEPTED, SKIPPED = "accepted", "skipped"
# Rejection reasons, as they appear in dead letters.
MALFORMED = "malformedJson"
MISSING_OP = "missingOp"
UNKNOWN_OP = "unknownOp"
DECODE_ERROR = "decodeError"
NO_FIRST_COLUMN = "InsertOrUpBeforeRowDataLack"
INCOMPLETE = "rowDataLack"
EXTRA_COLUMNS = "extraColumns"
NULL_KEY = "nullKey"
REJECT_REASONS = (
    MALFORMED,
    MISSING_OP,
    UNKNOWN_OP,
    DECODE_ERROR,
    NO_FIRST_COLUMN,
    INCOMPLETE,
    EXTRA_COLUMNS,
    NULL_KEY,
)

BY_POSITION, BY_NAME = COMPLETENESS_RULES = ("by_position", "by_name")

# Whether a changelog row modifies the table. The before image of an update never does.
IS_EFFECTIVE = f"(verdict = '{ACCEPTED}' AND row_kind != '-U')"
IS_REJECTED = f"verdict NOT IN ('{ACCEPTED}', '{SKIPPED}')"


@dataclass(frozen=True)
class Feed:
    """A source topic, its target table, and the rekeying applied to its fields."""

    topic: str
    spec: TableSpec
    rekey: Rekey = Rekey()


def filter_by_feeds(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return messages.filter(f"topic IN ({literals(feed.topic for feed in feeds)})")


def case_by_topic(feeds: Sequence[Feed], build_expr: Callable[[int, Feed], str]) -> str:
    """Build a SQL expression that selects ``build_expr(index, feed)`` by the message's topic."""
    if len(feeds) == 1:
        return build_expr(0, feeds[0])
    branches = (
        f"WHEN {literal(f.topic)} THEN {build_expr(i, f)}" for i, f in enumerate(feeds)
    )
    return f"CASE topic {' '.join(branches)} END"


def with_change_sides(
    parsed: DataFrame, side_expr: str, feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Add ``op``, and the structs ``old`` and ``new`` for the sides that the operation has.

    ``side_expr`` builds each struct from ``_side``, which has the fields ``image_no``,
    ``row_kind``, ``image`` and, for ``feeds`` with nested columns, ``tree``.
    """
    op = envelopes.member("OP")
    nested_topics = [
        feed.topic for feed in feeds if feed.spec.comparable != feed.spec.columns
    ]

    def side(image_no: int, row_kind: str, member: str) -> str:
        values = {"image_no": str(image_no), "row_kind": literal(row_kind)}
        tree = documents.get_path("_document", member)
        return named_struct({**values, "image": envelopes.image(member), "tree": tree})

    sides = f"""CASE {op} WHEN 'I' THEN array(NULL, {side(0, "+I", INSERT_IMAGE)})
        WHEN 'U' THEN array({side(0, "-U", BEFORE_IMAGE)}, {side(1, "+U", AFTER_IMAGE)})
        WHEN 'D' THEN array({side(0, "-D", BEFORE_IMAGE)}, NULL) END"""
    document = "CAST(NULL AS VARIANT)"
    if nested_topics:
        document = (
            f"IF(topic IN ({literals(nested_topics)}), {envelopes.DOCUMENT}, NULL)"
        )
    side_structs = f"transform({sides}, _side -> IF(_side IS NULL, NULL, {side_expr}))"
    change = named_struct({"op": op, "old": "_sides[0]", "new": "_sides[1]"})
    return expand_struct(
        parsed, let("_sides", let("_document", document, side_structs), change)
    )


def explode_images(messages: DataFrame, keep_sideless: bool = False) -> DataFrame:
    """Flatten each side into a row; optionally emit a null side for messages that have none."""
    sideless = "old IS NULL AND new IS NULL" if keep_sideless else "false"
    sides = messages.selectExpr(
        "*", f"stack(2, old, {sideless}, new, false) AS (side, sideless)"
    )
    filtered = sides.filter("side IS NOT NULL OR sideless")
    return filtered.select("*", "side.*").drop("old", "new", "side", "sideless")


def _side_struct(**values: str) -> str:
    return named_struct(
        {"image_no": "_side.image_no", "row_kind": "_side.row_kind", **values}
    )


def expand_changelog(parsed: DataFrame) -> DataFrame:
    """Return one row per image the operation requires; ``image`` is null if it is missing."""
    return explode_images(with_change_sides(parsed, _side_struct(image="_side.image")))


def decode_changes(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per image with its typed ``row``, which is null if decoding fails."""
    side_expr = _with_decoded_row(feed, _side_struct(row="_row"))
    return explode_images(
        with_change_sides(filter_by_feeds(parsed, [feed]), side_expr, [feed])
    )


def _with_decoded_row(feed: Feed, body: str) -> str:
    """Bind the side's rekeyed image to ``_image`` and its typed row to ``_row`` in ``body``."""
    row = decoding.decode_row(feed.spec, "_image", "_side.tree")
    return let("_image", feed.rekey.image("_side.image"), let("_row", row, body))


def verdict(
    spec: TableSpec,
    row_kind: str,
    image: str,
    row: str,
    completeness: str = BY_POSITION,
) -> str:
    """Build the SQL expression that validates an image and its typed row.

    By position, an after image or a delete with n members must populate the table's first n
    columns. This accepts a key-only image and rejects a full row with a null in the middle. By
    name, an update must include every column, null or not, and a delete must contain the key.
    """
    null_checks = [f"{value} IS NULL" for value in fields(row, spec.columns)]
    has_null_key = any_of(f"{value} IS NULL" for value in fields(row, spec.key))
    rules = [
        (DECODE_ERROR, f"{row} IS NULL"),
        (NO_FIRST_COLUMN, f"{row_kind} IN ('+I', '-U') AND {null_checks[0]}"),
    ]
    if completeness == BY_POSITION:
        member_count = decoding.member_count(image)
        first_null = f"array_position(array({', '.join(null_checks)}, true), true)"
        exceeds_prefix = (
            f"{row_kind} IN ('+U', '-D') AND {member_count} >= {first_null}"
        )
        rules += [
            (INCOMPLETE, f"{any_of(null_checks)} AND {exceeds_prefix}"),
            (EXTRA_COLUMNS, exceeds_prefix),
        ]
    elif completeness == BY_NAME:
        names = f"array({literals(spec.members.values())})"
        has_missing_member = f"size(array_except({names}, map_keys({image}))) > 0"
        is_incomplete = f"CASE {row_kind} WHEN '+U' THEN {has_missing_member} WHEN '-D' THEN {has_null_key} END"
        rules.append((INCOMPLETE, is_incomplete))
    else:
        raise ValueError(f"unknown completeness rule {completeness!r}")
    return first_matching_label(
        [*rules, (NULL_KEY, has_null_key)], otherwise=literal(ACCEPTED)
    )


def validate_messages(
    parsed: DataFrame, feeds: Sequence[Feed], completeness: str = BY_POSITION
) -> DataFrame:
    """Add a ``verdict`` and, for feed ``i``, a typed ``row_<i>`` to each side of a message.

    A message-level error is reported as the verdict of an ``old`` side without ``row_kind``. A
    null payload has no sides, and an update whose before image fails to decode has no ``new`` side.
    """
    null_rows = {f"row_{index}": "NULL" for index in range(len(feeds))}

    def build_side_expr(index: int, feed: Feed) -> str:
        verdict_expr = verdict(
            feed.spec, "_side.row_kind", "_image", "_row", completeness
        )
        return _with_decoded_row(
            feed,
            _side_struct(verdict=verdict_expr, **null_rows | {f"row_{index}": "_row"}),
        )

    error_rules = [(MALFORMED, "status = 'malformed'"), (MISSING_OP, "op IS NULL")]
    error_side = {
        "image_no": "0",
        "row_kind": "NULL",
        "verdict": first_matching_label(error_rules, literal(UNKNOWN_OP)),
    }
    is_invalid = "status IS NOT NULL AND old IS NULL AND new IS NULL"
    return with_columns(
        with_change_sides(
            filter_by_feeds(parsed, feeds), case_by_topic(feeds, build_side_expr), feeds
        ),
        old=f"IF({is_invalid}, {named_struct(error_side | null_rows)}, old)",
        new=f"IF(old.verdict = '{DECODE_ERROR}', NULL, new)",
    )


def validate_feeds(parsed: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per verdict across feeds, with the typed key as text in ``row_key``."""
    row_key = case_by_topic(
        feeds, lambda index, feed: join_as_text(fields(f"row_{index}", feed.spec.key))
    )
    return with_columns(
        explode_images(validate_messages(parsed, feeds)), row_key=row_key
    )


def is_key_change(spec: TableSpec, feed_index: int = 0) -> str:
    """Build a predicate for validated updates that change the key and have both sides accepted."""
    old_key, new_key = (
        fields(f"{side}.row_{feed_index}", spec.key) for side in ("old", "new")
    )
    key_differs = any_of(
        f"{before} != {after}" for before, after in zip(old_key, new_key)
    )
    return (
        f"(old.verdict = '{ACCEPTED}' AND new.verdict = '{ACCEPTED}' AND {key_differs})"
    )


def convert_old_keys_to_deletes(
    validated: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Convert the before image of a key-changing update to a delete, so no stale row remains."""
    key_changed = case_by_topic(
        feeds, lambda index, feed: is_key_change(feed.spec, index)
    )
    row_kind = F.expr(f"IF({key_changed}, '-D', old.row_kind)")
    return validated.withColumn("old", F.col("old").withField("row_kind", row_kind))


def validate_changes(
    parsed: DataFrame,
    feed: Feed,
    completeness: str = BY_POSITION,
    delete_old_keys: bool = False,
) -> DataFrame:
    """Return one row per verdict in a feed, with raw ``image``, ``row`` and arrival ``position``."""
    validated = validate_messages(parsed, [feed], completeness)
    if delete_old_keys:
        validated = convert_old_keys_to_deletes(validated, [feed])
    image = f"""CASE row_kind WHEN '+I' THEN {envelopes.image(INSERT_IMAGE)}
        WHEN '+U' THEN {envelopes.image(AFTER_IMAGE)} ELSE {envelopes.image(BEFORE_IMAGE)} END"""
    changes = explode_images(validated).withColumnRenamed("row_0", "row")
    return with_columns(changes, image=image, position=envelopes.ARRIVAL_ORDER)
