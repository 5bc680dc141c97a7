"""Parse and serialize strings that must contain exactly one standard JSON object.

Spark has two JSON parsers. ``from_json`` is faster and is used for simple objects; the VARIANT
parser handles everything else. Both have behaviors that need a workaround:

* They ignore trailing content after the first value. The input is therefore wrapped in an array
  with its hash, which is parsed at the expected index only if nothing follows the object.
* They normalize numbers, so ``1.50`` would become ``1.5``. In the few inputs affected, such numbers
  pass through the VARIANT parser as strings prefixed with the row's ``mark`` column. The marker
  includes the input's hash, so it does not collide with the input's content.
* They serialize nested values differently. Nested values therefore always use the VARIANT parser,
  which produces compact JSON with sorted keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lakeward.functions.sql import (
    any_of,
    field,
    identifier,
    let,
    literal,
    regexp_replace,
)

WHITESPACE = " \t\n\r"
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
TEXT = "string"
TEXT_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"

_INTEGER = r"-?(?:0|[1-9]\d*+)"
_EXPONENT = r"[eE][+-]?\d++"
_LOSSY_NUMBER = (
    rf"(?:{_INTEGER}(?:\.\d++(?:{_EXPONENT})?|{_EXPONENT})|-0|-?[1-9]\d{{38,}}+)"
)
_VALUE_END = r"(?=\s*+[,\]}])"
_UP_TO_NEXT_LOSSY_NUMBER = (
    rf'(?:{STRING_TOKEN}|[^"\d-]++|(?!{_LOSSY_NUMBER}{_VALUE_END})[\d.eE+-]++)*+'
)
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNumLen', '0', 'columnNameOfCorruptRecord', 'flawed')"""


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session's VARIANT parser to accept duplicate keys, as standard JSON does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _struct_type(field_types: Mapping[str, str]) -> str:
    field_defs = (
        f"{identifier(name)}: {dtype}"
        for name, dtype in {**field_types, "seal": TEXT}.items()
    )
    return f"struct<{', '.join(field_defs)}>"


def parse_simple_object(text: str, field_types: Mapping[str, str]) -> str:
    """Parse a simple JSON object into a struct; return null if it needs the VARIANT parser.

    A simple object is valid JSON that matches ``field_types`` and has no duplicate map keys,
    nested values or unquoted numbers. The parser is configured to reject unquoted numbers.
    """
    sentinel = """'{"seal":"', _seal, '"}'"""
    wrapped = (
        f"""concat('{{"parts":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    schema = f"parts array<{_struct_type(field_types)}>, flawed string"
    needs_fallback = any_of(
        _needs_full_parse(field("_read.parts[1]", name), dtype)
        for name, dtype in field_types.items()
    )
    is_simple = f"""_read.flawed IS NULL AND size(_read.parts) = 3
        AND _read.parts[0].seal = _seal AND _read.parts[2].seal = _seal AND {needs_fallback} IS NOT TRUE"""
    parse_expr = f"from_json({wrapped}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
    validated = let("_read", parse_expr, f"IF({is_simple}, _read.parts[1], NULL)")
    return let("_seal", f"string(xxhash64({text}))", validated)


def _needs_full_parse(value: str, dtype: str) -> str:
    """Check whether a field may be nested, or is a map with such a value or duplicate keys."""
    looks_nested = "startswith({0}, '{{') OR startswith({0}, '[')".format
    if dtype == TEXT:
        return looks_nested(value)
    has_duplicate_keys = (
        f"array_size(array_distinct(map_keys({value}))) < size({value})"
    )
    return f"{has_duplicate_keys} OR exists(map_values({value}), _held -> {looks_nested('_held')})"


def parse_any_object(text: str, marker: str, field_types: Mapping[str, str]) -> str:
    """Like ``parse_simple_object``, for any standard JSON object. Type mismatches yield null."""
    is_object = f"startswith(trim(LEADING {literal(WHITESPACE)} FROM {text}), '{{')"
    is_fully_parsed = f"try_variant_get(_document, '$[1]', 'bigint') = xxhash64({text})"
    values = get_path("_document", as_type=_struct_type(field_types))
    # In the serialized struct, a marked number is a whole string or is escaped inside nested JSON.
    restored_json = _restore_numbers(f"to_json({values})", marker, r'(?:\\")?')
    restored_values = (
        f"from_json({restored_json}, {literal(_struct_type(field_types))})"
    )
    values = f"IF({marker} IS NULL, {values}, {restored_values})"
    return let(
        "_document",
        parsed(text, marker),
        f"IF({is_fully_parsed} AND {is_object}, {values}, NULL)",
    )


def number_marker_for(text: str) -> str:
    """Return a marker if ``text`` may contain a number that parsing would normalize, else null."""
    number_pattern = rf"[:,\[]\s*+{_LOSSY_NUMBER}{_VALUE_END}"
    return f"IF({text} RLIKE {literal(number_pattern)}, concat('number', xxhash64({text}), ':'), NULL)"


def parsed(text: str, marker: str) -> str:
    """Parse JSON into a VARIANT for ``get_path``, tagging lossy numbers with ``marker`` if set."""
    next_number = literal(rf"(?s)\G({_UP_TO_NEXT_LOSSY_NUMBER})({_LOSSY_NUMBER})")
    replacement = f"""concat({literal('$1"')}, {marker}, {literal('$2"')})"""
    content = f"IF({marker} IS NULL, {text}, regexp_replace({text}, {next_number}, {replacement}))"
    return f"try_parse_json(concat('[', {content}, ',', xxhash64({text}), ']'))"


def get_path(document: str, *keys: str, as_type: str = "variant") -> str:
    """Extract the value at the path ``keys``; return null if it is missing or cannot be cast."""
    path = "$[0]" + "".join(f'["{key}"]' for key in keys)
    return f"try_variant_get({document}, {literal(path)}, {literal(as_type)})"


def strip_number_markers(text: str) -> str:
    """Remove number markers from extracted text, restoring the source's number formatting."""
    restored = _restore_numbers("_taken", "mark", '"?')
    return let("_taken", text, f"IF(contains(_taken, mark), {restored}, _taken)")


def _restore_numbers(text: str, marker: str, quote: str) -> str:
    number_pattern = literal(rf"([\d.eE+-]++){quote}")
    return f"regexp_replace({text}, concat({literal(quote)}, {marker}, {number_pattern}), {literal('$1')})"


def value_text(value: str) -> str:
    """Convert a VARIANT to a string. Strings and nulls are unchanged; other values become JSON."""
    return strip_number_markers(f"try_variant_get({value}, '$', 'string')")


def written(value: str, keep_nulls: bool = False) -> str:
    """Serialize a VARIANT, or a map of VARIANTs, as compact JSON."""
    json_text = f"to_json({value})"
    return strip_number_markers(
        json_text if keep_nulls else _drop_null_members(json_text)
    )


def _drop_null_members(compact_json: str) -> str:
    """Remove null fields from compact JSON at any depth, leaving string contents unchanged."""
    null_field = f"{STRING_TOKEN}:null"
    drop_pattern = rf",{null_field}|(?<=\{{)(?:{null_field},?)++"
    keep_pattern = rf'(?:(?!{drop_pattern})(?:{STRING_TOKEN}|,|[^",]++))*+'
    cleaned = regexp_replace(
        "_json", rf"(?s)\G({keep_pattern})(?:{drop_pattern}|\z)", "$1"
    )
    return let("_json", compact_json, f"IF(contains(_json, ':null'), {cleaned}, _json)")
