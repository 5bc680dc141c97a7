"""Parse raw messages into change envelopes, and serialise envelopes back to JSON.

A message has the columns ``topic``, ``partition_id``, ``msg_offset``, ``appended_at`` and
``payload``. Its envelope is the JSON object in the payload: an operation code ``OP``, up to two
row images and the source's metadata.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeward.functions import documents
from lakeward.functions.cipher import Rekey
from lakeward.functions.decoding import counter, parse_timestamp_seconds
from lakeward.functions.documents import TEXT, TEXT_MAP, VARIANT_MAP
from lakeward.functions.salvage import salvage_json, standardise_json
from lakeward.functions.sql import (
    field,
    let,
    literal,
    literals,
    to_micros,
    named_struct,
)
from lakeward.operators.frames import expand_struct

MESSAGE_ID_COLUMNS = ("topic", "partition_id", "msg_offset")
# The Kafka header that stores a published message's position in arrival order.
POSITION_HEADER = "lakeward.position"

# The envelope members that the jobs read. A dead letter also has a reason and a table, and may
# have a delete's before image under ``Delete``.
SOURCE_MEMBERS = ("OP", "TABLE", "OP_SCN", "TRANSACTION_ID", "SEQ_ID", "OP_TIME")
INSERT_IMAGE, BEFORE_IMAGE, AFTER_IMAGE = IMAGE_MEMBERS = (
    "columnInfo",
    "Before",
    "After",
)
REASON_MEMBER = "errorInfo"
TABLE_MEMBER = "tableLoader"
DELETE_IMAGE = "Delete"

# Schemas for the ``keep`` argument of ``parse_envelopes``.
HEADER_SCHEMA = dict.fromkeys([*SOURCE_MEMBERS, REASON_MEMBER, TABLE_MEMBER], TEXT)
CHANGE_SCHEMA = HEADER_SCHEMA | dict.fromkeys(IMAGE_MEMBERS, TEXT_MAP)
DEAD_LETTER_SCHEMA = CHANGE_SCHEMA | {DELETE_IMAGE: TEXT_MAP}

# The full envelope, reparsed from its text, for rewriting it or reading nested values.
DOCUMENT = documents.parsed("text", "mark")
_MEMBERS = documents.get_path(DOCUMENT, as_type=VARIANT_MAP)

# Parse attempt numbers; salvage passes are numbered from 1.
_AS_IT_IS, _AS_LAX_JSON = 0, -1


def member(name: str) -> str:
    """Return an envelope member as raw text; null if it is absent or a JSON null."""
    return field("envelope", name)


def image(name: str) -> str:
    """Return a row image as a map from member name to text; null unless it is a JSON object."""
    return field("envelope", name)


COMMIT_NUMBER = counter(member("OP_SCN"))
SEQUENCE_NUMBER = counter(member("SEQ_ID"))
SOURCE_TIME = parse_timestamp_seconds(member("OP_TIME"))

# The orders in which changes can be applied, each as a numeric array used as the sort key.
ARRIVAL_ORDER = f"array({to_micros('appended_at')}, partition_id, msg_offset)"
OFFSET_ORDER = "array(msg_offset, partition_id)"
SOURCE_ORDER = f"concat(array(nvl({COMMIT_NUMBER}, -1), nvl({SEQUENCE_NUMBER}, -1)), {ARRIVAL_ORDER})"
ORDERS = {"arrival": ARRIVAL_ORDER, "offset": OFFSET_ORDER, "source": SOURCE_ORDER}


def parse_envelopes(
    messages: DataFrame,
    salvage_passes: int = 1,
    lax: bool = False,
    keep: Mapping[str, str] = CHANGE_SCHEMA,
    loose: bool = False,
) -> DataFrame:
    """Parse every payload, retrying failures with fallback strategies.

    With ``lax``, a payload is first retried as lax JSON, which is lossless; ``loose`` relaxes it
    further, as in ``standardise_json``. Up to ``salvage_passes`` lossy passes follow, each applied
    to the output of the previous one.

    Adds ``status`` (``valid``, ``lax``, ``repaired``, ``malformed``, or null for a null payload),
    ``passes`` (the salvage pass that succeeded), ``text`` (the successfully parsed text, else the
    payload), ``mark`` (see ``documents``) and ``envelope``, a struct of the members in ``keep``.
    """
    if salvage_passes < 0:
        raise ValueError("salvage_passes must not be negative")
    documents.allow_duplicate_json_keys(messages.sparkSession)
    lax_text = standardise_json("payload", loose) if lax else None
    fast_path = _parse_result_struct("'valid'", "_plain")
    fallback = _parse_with_fallbacks(salvage_passes, lax_text, keep)
    result = f"IF(_plain IS NULL, {fallback}, {fast_path})"
    return expand_struct(
        messages, let("_plain", documents.parse_simple_object("payload", keep), result)
    )


def _parse_with_fallbacks(
    salvage_passes: int, lax_text: str | None, keep: Mapping[str, str]
) -> str:
    """Build a fold over the parse attempts that keeps the first successful result.

    The plan holds one copy of the parser however many attempts there are. ``_plain`` is null here.
    """
    attempts = {_AS_IT_IS: ("'valid'", "payload")}
    if lax_text:
        attempts[_AS_LAX_JSON] = ("'lax'", lax_text)
    status = "'repaired'"
    text = salvage_json("IF(_number = 1, payload, _last.text)")
    for attempt_number, (attempt_status, attempt_text) in attempts.items():
        status = f"IF(_number = {attempt_number}, {attempt_status}, {status})"
        text = f"IF(_number = {attempt_number}, {attempt_text}, {text})"

    envelope = documents.parse_any_object("_text", "_mark", keep)
    result = _parse_result_struct(
        status, envelope, "_text", "_mark", "IF(_number > 0, _number, NULL)"
    )
    attempt = let(
        "_text", text, let("_mark", documents.number_marker_for("_text"), result)
    )
    failure_result = _parse_result_struct(
        "IF(payload IS NULL, NULL, 'malformed')", "_plain"
    )
    attempt_numbers = ", ".join(map(str, [*attempts, *range(1, salvage_passes + 1)]))
    return f"""aggregate(array({attempt_numbers}), {failure_result},
        (_last, _number) -> IF(_last.envelope IS NULL, {attempt}, _last),
        _last -> IF(_last.envelope IS NULL, {failure_result}, _last))"""


def _parse_result_struct(
    status: str,
    envelope: str,
    text: str = "payload",
    marker: str = "NULL",
    passes: str = "NULL",
) -> str:
    values = {
        "status": status,
        "passes": f"int({passes})",
        "text": text,
        "mark": f"string({marker})",
    }
    return named_struct({**values, "envelope": envelope})


def members(rekey: Rekey = Rekey()) -> str:
    """Return the envelope as a map of VARIANT values, with the configured image fields rekeyed.

    Fields that cannot be decrypted are dropped.
    """
    if not rekey.members:
        return _MEMBERS
    rekeyed = f"CAST({rekey.value('_name', documents.value_text('_value'))} AS VARIANT)"
    should_rekey = (
        f"_name IN ({literals(rekey.members)}) AND NOT is_variant_null(_value)"
    )
    values = f"""transform_values(try_variant_get(_image, '$', '{VARIANT_MAP}'),
        (_name, _value) -> IF({should_rekey}, {rekeyed}, _value))"""
    new_image = f"to_variant_object(map_filter({values}, (_name, _value) -> _value IS NOT NULL))"
    return f"""transform_values({_MEMBERS}, (_member, _image) ->
        IF(_member IN ({literals(IMAGE_MEMBERS)}), coalesce({new_image}, _image), _image))"""


def envelope_to_json(
    envelope_members: str = _MEMBERS,
    put: Mapping[str, str] | None = None,
    keep_nulls: bool = False,
) -> str:
    """Serialise an envelope as compact JSON. ``put`` adds or overrides members."""
    if put:
        not_overridden = f"(_member, _value) -> _member NOT IN ({literals(put)})"
        pairs = ", ".join(
            f"{literal(name)}, CAST({text} AS VARIANT)" for name, text in put.items()
        )
        overrides = f"map_filter(map({pairs}), (_member, _value) -> _value IS NOT NULL)"
        envelope_members = (
            f"map_concat(map_filter({envelope_members}, {not_overridden}), {overrides})"
        )
    return documents.written(envelope_members, keep_nulls)


def rewrite_envelopes(
    messages: DataFrame, rekey: Rekey, salvage_passes: int
) -> DataFrame:
    """Replace each ``readable`` payload with its rekeyed envelope, dropping null members."""
    return parse_envelopes(messages, salvage_passes, keep=HEADER_SCHEMA).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "appended_at",
        "envelope IS NOT NULL AS readable",
        f"IF(envelope IS NULL, payload, {envelope_to_json(members(rekey))}) AS payload",
    )
