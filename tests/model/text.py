"""Pure-Python reference implementations of JSON parsing, JSON repair and type casting."""

import json
import math
import re
import struct
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Decimal

from tests.model.aes import from_base64

TRIM_CHARS = "".join(map(chr, range(33)))
WHITESPACE = " \t\n\x0b\x0c\r"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


class JsonNumber:
    """A JSON number literal that preserves its original text."""

    def __init__(self, text):
        self.text = text


def _reject_constant(constant):
    raise ValueError(constant)


def parse(text):
    try:
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{to_json(k)}:{to_json(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_json, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def text_of(value):
    return value if value is None or isinstance(value, str) else to_json(value)


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(item) for name, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def salvage(text):
    segments = text.split('"')
    for index in range(len(segments) - 1):
        segments[index] = segments[index].rstrip(WHITESPACE)
        segments[index + 1] = segments[index + 1].lstrip(WHITESPACE)
    text = '"'.join(segments)
    text = text and "{" + text[1:]

    separator_pos = text.find('":"')
    while separator_pos >= 0:
        quote_pos = text.find('"', separator_pos + 3)
        while quote_pos >= 0:
            is_closing = text[quote_pos + 1 : quote_pos + 2] in (",", "}")
            lookahead = text[quote_pos + 2 : quote_pos + 3]
            if not is_closing or lookahead.isalpha() or lookahead.isdecimal():
                text = f"{text[:quote_pos]}\u2018{text[quote_pos + 1 :]}"
            quote_pos = -1 if is_closing else text.find('"', quote_pos)
        separator_pos = text.find('":"', separator_pos + 1)

    result, pos = [], 0
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        is_known_escape = next_char and next_char in "01234567bnrt'\""
        result.append(char * 2 if char == "\\" and not is_known_escape else char)
        pos += 2 if char == next_char == "\\" else 1
    return "".join(result)


def parse_lenient(text):
    """Parse non-standard JSON by normalizing it token by token.

    Handles single quotes, unquoted keys, trailing commas and non-standard escapes.
    """

    def normalize_escape(match):
        char = match[0][-1]
        if len(match[0]) == 2 and char not in "'01234567":
            return match[0]
        return f"\\u{int(char) if char.isdigit() else ord(char):04x}"

    def normalize_token(match):
        string, key, _ = match.groups()
        if string:
            return '"' + re.sub(r'(?s)\\.|"', normalize_escape, string[1:-1]) + '"'
        return f'"{key}"' if key else match[3] or ""

    string_pattern = r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'"""
    key_pattern = r"(?<![\w$])(?!\d)[\w$]+(?=\s*:)"
    return parse(
        re.sub(
            rf"(?s)({string_pattern})|({key_pattern})|([\[{{,]\s*,)|,(?=\s*[\]}}])",
            normalize_token,
            text,
        )
    )


def _match_literal(value, pattern):
    text = text_of(value).strip(TRIM_CHARS)
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def _check_range(number, limit):
    if not -limit <= number < limit:
        raise ValueError(number)
    return number


def _parse_double(value):
    number = float(_match_literal(value, NUMBER_PATTERN))
    _check_range(abs(number), math.inf)
    return number


def _parse_float(value):
    (number,) = struct.unpack("<f", struct.pack("<f", _parse_double(value)))
    return number


def _parse_decimal(value, limit=10**10):
    rounded = Decimal(_match_literal(value, NUMBER_PATTERN)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    _check_range(abs(rounded), limit)
    return rounded + 0


def _parse_timestamp(value):
    text = _match_literal(
        value, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?"
    )
    return datetime.fromisoformat(text[:26])


def _require_type(value, expected_type):
    if not isinstance(value, expected_type):
        raise ValueError(value)
    return value


def _parse_site(value):
    schema = {"cell": "string", "lat": "double", "lon": "double"}
    return {
        name: cast_value(_require_type(value, dict).get(name.upper()), t)
        for name, t in schema.items()
    }


_PARSERS = {
    "string": text_of,
    "boolean": lambda value: text_of(value).strip(TRIM_CHARS).lower() == "true",
    "int": lambda value: _check_range(int(_match_literal(value, r"[+-]?\d+")), 2**31),
    "bigint": lambda value: _check_range(
        int(_match_literal(value, r"[+-]?\d+")), 2**63
    ),
    "money": _parse_decimal,
    "fee": lambda value: _parse_decimal(value, 10**6),
    "float": _parse_float,
    "double": _parse_double,
    "date": lambda value: date.fromisoformat(_match_literal(value, r"\d{4}-\d\d-\d\d")),
    "timestamp": _parse_timestamp,
    "time": lambda value: str(
        time.fromisoformat(_match_literal(value, r"([01]\d|2[0-3]):\d\d:\d\d"))
    ),
    "uuid": lambda value: _match_literal(
        value, r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){4}[0-9a-f]{8}"
    ).lower(),
    "binary": lambda value: _require_type(
        from_base64(text_of(value).strip(TRIM_CHARS)), bytes
    ),
    "bands": lambda value: [
        cast_value(band, "int") for band in _require_type(value, list)
    ],
    "site": _parse_site,
}


def cast_value(value, data_type):
    """Cast ``value`` to ``data_type``, raising ``ValueError`` or ``ArithmeticError`` on failure."""
    return None if value is None else _PARSERS[data_type](value)


def decode(image, schema, spelling=str.upper):
    """Decode an image into a typed row, or return ``None`` if it is missing or any cast fails."""
    if image is None:
        return None
    try:
        return {
            name: cast_value(image.get(spelling(name)), data_type)
            for name, data_type in schema.items()
        }
    except (ValueError, ArithmeticError):
        return None
