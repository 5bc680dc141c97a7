"""Decode the string fields of CDC row images into typed values.

Every decoder returns null for invalid input, so a failure is a non-null input that decodes to null.
Spark's casts accept values that are not allowed in a feed, such as ``2024-5-6`` or ``NaN``, so each
cast is guarded by a regex.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeward.functions import documents
from lakeward.functions.cipher import from_base64
from lakeward.functions.sql import (
    any_of,
    field,
    let,
    literal,
    literals,
    matches,
    named_struct,
    trim_padding,
)
from lakeward.spec import NESTED_TYPES, TableSpec

# Source formats for each data type.
_INTEGER = r"[+-]?\d++"
_FRACTION = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = _FRACTION + r"(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP = rf"{_DATE} {_TIME}(?:\.\d{{1,9}})?"
_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_FORMAT_PATTERNS = {"uuid": _UUID, "time": _TIME}


def decode_scalar(
    text: str, data_type: DataType, text_format: str | None = None
) -> str:
    """Decode a string as a scalar of ``data_type``; return null if it is invalid."""
    cast = f"try_cast({text} AS {data_type.simpleString()})"
    match data_type:
        case StringType() if text_format:
            is_valid = _matches_padded(text, _FORMAT_PATTERNS[text_format])
            return f"IF({is_valid}, translate({trim_padding(text)}, 'ABCDEF', 'abcdef'), NULL)"
        case StringType():
            return text
        case BooleanType():
            return _matches_padded(text, "(?i:true)")
        case IntegralType():
            return f"IF({_matches_padded(text, _INTEGER)}, {cast}, NULL)"
        case DecimalType():
            # Zero or tiny values with extreme exponents must bypass the decimal cast.
            return f"""CASE WHEN {_matches_padded(text, _FRACTION)} THEN {cast}
                WHEN NOT {_matches_padded(text, _NUMBER)} THEN NULL
                WHEN try_cast({text} AS DOUBLE) = 0 THEN CAST(0 AS {data_type.simpleString()})
                WHEN abs(try_cast({text} AS DOUBLE)) < 1e39 THEN {cast} END"""
        case FloatType() | DoubleType():
            return f"IF({_matches_padded(text, _NUMBER)} AND abs({cast}) < double('inf'), {cast}, NULL)"
        case DateType():
            return f"IF({_matches_padded(text, _DATE)}, {cast}, NULL)"
        case TimestampNTZType() | TimestampType():
            return f"IF({_matches_padded(text, _TIMESTAMP)}, {cast}, NULL)"
        case BinaryType():
            return from_base64(trim_padding(text))
    raise ValueError(
        f"row images cannot hold a value of type {data_type.simpleString()}"
    )


def decode_row(
    spec: TableSpec, image: str, variant: str = "CAST(NULL AS VARIANT)"
) -> str:
    """Decode a row image to the table schema; return null if it is missing or any value is invalid.

    ``image`` maps field names to strings. ``variant`` is the same image as a VARIANT. It is used
    only for arrays, maps and structs, to distinguish them from strings that look like JSON.
    """
    values_by_name = ", ".join(
        member_text(image, field_name) for field_name in spec.members.values()
    )
    field_names = f"array({literals(spec.members.values())})"
    # Map lookups are O(n), so read by position when the fields are already in schema order.
    in_schema_order = f"map_keys({image}) = slice({field_names}, 1, size({image}))"
    raw_array = f"IF({in_schema_order}, map_values({image}), array({values_by_name}))"
    row = _decode_struct(
        raw_array,
        spec.columns,
        lambda name, text: decode_column(spec, name, text, variant),
    )
    return f"IF({image} IS NULL, NULL, {row})"


def decode_column(spec: TableSpec, column: str, text: str, variant: str) -> str:
    """Decode a column from its string value or, for nested types, from the image's VARIANT."""
    data_type = spec.schema[column].dataType
    if isinstance(data_type, NESTED_TYPES):
        value = _decode_variant(
            _get_variant_field(variant, spec.members[column]), data_type, spec
        )
        return f"IF({text} IS NULL, NULL, {value})"
    return decode_scalar(text, data_type, spec.formats.get(column))


def member_text(image: str, field_name: str) -> str:
    return f"{image}[{literal(field_name)}]"


def member_names(image: str) -> str:
    """Return the names of a row image's non-null fields."""
    return f"map_keys(map_filter({image}, (_name, _text) -> _text IS NOT NULL))"


def member_count(image: str) -> str:
    """Count a row image's non-null fields; return null if the image is null."""
    return f"array_size(array_compact(map_values({image})))"


def parse_timestamp_seconds(text: str) -> str:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    return f"IF({matches(text, f'{_DATE} {_TIME}')}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def counter(text: str) -> str:
    """Parse a commit or sequence number of 1 to 18 digits; return null if invalid."""
    return f"IF({matches(text, '[0-9]{1,18}')}, try_cast({text} AS BIGINT), NULL)"


def _matches_padded(text: str, pattern: str) -> str:
    return matches(text, rf"[\x00-\x20]*+{pattern}[\x00-\x20]*+")


def _get_variant_field(variant: str, field_name: str) -> str:
    path = f'$["{field_name}"]'
    return f"try_variant_get({variant}, {literal(path)}, 'variant')"


def _decode_struct(
    raw_array: str, names: Sequence[str], decode_fn: Callable[[str, str], str]
) -> str:
    """Decode ``raw_array`` into a struct; return null if any non-null value fails to decode."""
    raw_values = {name: f"get(_raw, {index})" for index, name in enumerate(names)}
    decoded = {name: decode_fn(name, raw_values[name]) for name in names}
    has_error = any_of(
        f"{field('_typed', name)} IS NULL AND {raw_values[name]} IS NOT NULL"
        for name in names
        if decoded[name] != raw_values[name]
    )
    return let(
        "_raw",
        raw_array,
        let("_typed", named_struct(decoded), f"IF({has_error}, NULL, _typed)"),
    )


def _decode_variant(variant: str, data_type: DataType, spec: TableSpec) -> str:
    """Recursively decode a VARIANT; return null if it or any nested value is invalid."""
    value_or_null = "IF(is_variant_null(_part), NULL, _part)"
    elements = f"transform(try_variant_get({variant}, '$', 'array<variant>'), _part -> {value_or_null})"
    entries = f"""transform_values(try_variant_get({variant}, '$', '{documents.VARIANT_MAP}'),
        (_name, _part) -> {value_or_null})"""
    match data_type:
        case ArrayType():
            element = _decode_variant("_part", data_type.elementType, spec)
            return _validate_container(
                elements, f"transform(_parts, _part -> {element})", "{}"
            )
        case MapType(keyType=StringType()):
            value = _decode_variant("_part", data_type.valueType, spec)
            values = f"transform_values(_parts, (_name, _part) -> {value})"
            return _validate_container(entries, values, "map_values({})")
        case StructType():
            types = {
                struct_field.name: struct_field.dataType for struct_field in data_type
            }
            raw_array = f"array({', '.join(member_text('_parts', spec.member(n)) for n in types)})"
            record = _decode_struct(
                raw_array,
                list(types),
                lambda n, child: _decode_variant(child, types[n], spec),
            )
            return let("_parts", entries, f"IF(_parts IS NULL, NULL, {record})")
    return let(
        "_leaf", documents.value_text(variant), decode_scalar("_leaf", data_type)
    )


def _validate_container(raw: str, decoded: str, array_template: str) -> str:
    """Evaluate ``decoded`` with ``raw`` bound to ``_parts``; return null if decoding adds nulls."""
    raw_count, decoded_count = (
        f"array_size(array_compact({array_template.format(name)}))"
        for name in ("_parts", "_values")
    )
    return let(
        "_parts",
        raw,
        let("_values", decoded, f"IF({raw_count} = {decoded_count}, _values, NULL)"),
    )
