"""Cluster unrecoverable payloads by corruption pattern.

A payload's skeleton is what remains after masking its content and collapsing every well-formed
member. It starts with the objects still open at the first syntax error, followed by the error.
Messages truncated inside an image all reduce to the same few characters regardless of table and
row, so clustering is a plain aggregation with no pairwise comparison of payloads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.sql import (
    first_matching_label,
    let,
    literal,
    regexp_replace,
    named_struct,
)
from lakeward.operators.envelopes import HEADER_SCHEMA, parse_envelopes
from lakeward.operators.frames import expand_struct

_VALID_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_VALUE = r'(?:[a9]|""|\{\}|\[\])'
_COLLAPSE_VALID_JSON_STEPS = (
    (rf'(?<=\{{)(?:"":{_VALUE},)++', ""),
    (rf'\{{"":{_VALUE}\}}', "{}"),
    (rf"(?<=\[)(?:{_VALUE},)++", ""),
    (rf"\[{_VALUE}\]", "[]"),
)
# Mask strings as "", words as a, other values as 9 and unprintable characters as ?.
_SKELETON_STEPS = (
    (rf'\G([^"]*+"){_VALID_STRING_CONTENT}("?)', "$1$2"),
    (r'(?<!")\s++|(?<="")\s++', ""),
    (r"[\p{C}�]++", "?"),
    (r"\b(?:null|true|false)\b|-?\b\d[\d.]*+", "9"),
    (r"\p{L}[\p{L}\p{N}]*+", "a"),
)

# The first pattern to match the start of a skeleton sets the corruption type, and its capture group
# is the signature. The rest is ignored, because one stray quote corrupts everything after it.
_OPEN_CONTAINERS = r'(?:\{"":|\[)*+'
_CORRUPTION_PATTERNS = (
    ("blank", r"()\z"),
    ("binary junk", r"(\?)"),
    ("JSON, but no object", r'(9|""|\[\])\z'),
    ("text after the object", r"(\{\})"),
    ("plain text", r'([^{\["])[^"]*\z'),
    ("text before the object", r"([^{\[])"),
    ("cut off", rf'({_OPEN_CONTAINERS})(?:\{{?"?(?:"|\\a?)?|{_VALUE})\z'),
    ("bad escape", rf'({_OPEN_CONTAINERS}\{{?"\\)'),
    ("control character in a value", rf'({_OPEN_CONTAINERS}"\?)'),
    ("quotes in a value", rf'({_OPEN_CONTAINERS})(?:""[^,}}]|\{{(?:[^"]|""[^:]))'),
    ("other", rf'({_OPEN_CONTAINERS}\{{?"*.?)'),
)


def damage_clusters(messages: DataFrame, salvage_passes: int = 4) -> DataFrame:
    """Aggregate the payloads that ingest cannot parse by ``damage`` type and ``signature``.

    ``curable`` counts those that loose parsing or ``salvage_passes`` passes would recover, and
    ``example`` is the shortest payload in the cluster.
    """
    parsed = parse_envelopes(messages, keep=HEADER_SCHEMA)
    malformed = parsed.filter("status = 'malformed'").select(*messages.columns)
    patterns = {
        kind: literal(rf"(?s)\A{pattern}") for kind, pattern in _CORRUPTION_PATTERNS
    }
    signature_branches = (
        f"WHEN _skeleton RLIKE {pattern} THEN regexp_extract(_skeleton, {pattern}, 1)"
        for pattern in patterns.values()
    )
    classification = {
        "damage": first_matching_label(
            (kind, f"_skeleton RLIKE {pattern}") for kind, pattern in patterns.items()
        ),
        "signature": f"CASE {' '.join(signature_branches)} END",
    }
    retried = parse_envelopes(
        malformed, salvage_passes, lax=True, keep=HEADER_SCHEMA, loose=True
    )
    return (
        expand_struct(
            retried,
            let(
                "_skeleton", _extract_skeleton("payload"), named_struct(classification)
            ),
        )
        .groupBy("damage", "signature")
        .agg(
            F.expr("count(1) AS messages"),
            F.expr("count_if(status != 'malformed') AS curable"),
            F.expr("array_join(sort_array(collect_set(topic)), ',') AS topics"),
            F.expr("min(appended_at) AS first_seen"),
            F.expr("max(appended_at) AS last_seen"),
            F.expr("min_by(payload, struct(length(payload), payload)) AS example"),
        )
    )


def _extract_skeleton(payload: str) -> str:
    """Mask a payload and collapse one nesting level per round; rounds after convergence are no-ops."""
    rounds = f"sequence(0, regexp_count(_masked, {literal(r'[\]}]')}))"
    initial_state = named_struct({"text": "_masked", "before": "''"})
    collapsed = _apply_replacements("_at.text", _COLLAPSE_VALID_JSON_STEPS)
    next_state = named_struct({"text": collapsed, "before": "_at.text"})
    step = f"(_at, _round) -> IF(_at.text = _at.before, _at, {next_state})"
    skeleton = f"aggregate({rounds}, {initial_state}, {step}, _at -> _at.text)"
    return let("_masked", _apply_replacements(payload, _SKELETON_STEPS), skeleton)


def _apply_replacements(text: str, steps: Iterable[tuple[str, str]]) -> str:
    for pattern, replacement in steps:
        text = regexp_replace(text, pattern, replacement)
    return text
