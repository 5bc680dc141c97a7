"""Repair malformed or non-standard JSON so that strict parsing can be retried."""

from __future__ import annotations

from lakeward.functions.documents import STRING_TOKEN
from lakeward.functions.sql import literal, matches, regexp_replace

# Replacement for an unescaped double quote inside a value: the left single quotation mark.
STRAY_QUOTE = "\u2018"
# A backslash followed by one of these characters is left unchanged by a salvage pass.
PRESERVED_ESCAPES = "01234567bnrt'\""

# The (pattern, replacement) pairs of one salvage pass, applied in order.
_SALVAGE_STEPS = (
    # Strip whitespace adjacent to a double quote. Each run is matched only from its start.
    (r'\s(?:(?<="\s)\s*+|(?<!\s\s)\s*+(?="))', ""),
    # Replace the possibly corrupt first character with an opening brace.
    (r"(?s)\A.", "{"),
    # Replace quotes inside a value. A match starts at the opening quote or the last replaced quote,
    # and ends at a quote that does not appear to close the value.
    (r'((?:\G(?<=")(?![,}])|":")[^"]*+)"(?![,}](?![\p{L}\p{Nd}]))', "$1" + STRAY_QUOTE),
    # Escape lone backslashes. Escaped backslashes are matched as a pair so they stay unchanged.
    (rf"\\\\|\\(?![{PRESERVED_ESCAPES}])", r"\\\\"),
)

_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_BARE_NAME = r"[\p{L}_$][\p{L}\p{Nd}_$]*+"
_LAX_TOKEN = (
    rf"(?s){STRING_TOKEN}|{_SINGLE_QUOTED}|{_BARE_NAME}(?:\s*+:)?"
    r"|[\[{,]\s*+,|,\s*+[\]}]|\s++|[\d.+-]++|."
)
_STRING_FRAGMENT = r"""(?s)\\(?:x\p{XDigit}{2}|.)|[^\\"\x00-\x1f]++|."""


def salvage_json(text: str) -> str:
    """Apply one lossy repair pass: unescaped quotes are replaced and adjacent spaces removed."""
    for pattern, replacement in _SALVAGE_STEPS:
        text = regexp_replace(text, pattern, replacement)
    return text


def standardise_json(text: str, lenient: bool = False) -> str:
    """Convert non-standard JSON to standard JSON without changing any values.

    Handles single quotes, unquoted keys, trailing commas and the single-digit octal escapes ``\\0``
    to ``\\7``. If ``lenient`` is set, also handles ``\\x`` escapes and unescaped control characters
    in strings. Anything else is left for the strict parser to reject.
    """
    unquoted_key = rf"({_BARE_NAME})\s*+:"
    trailing_comma = r",\s*+[\]}]"
    string_body = "substr(token, 2, length(token) - 2)"
    content = _rewrite_matches(
        string_body, _STRING_FRAGMENT, "piece", _standardise_fragment(lenient)
    )
    token_expr = f"""CASE
        WHEN length(token) > 1 AND left(token, 1) IN ('"', {literal("'")})
            THEN concat('"', {content}, '"')
        WHEN {matches("token", unquoted_key)} THEN {regexp_replace("token", unquoted_key, '"$1":')}
        WHEN {matches("token", trailing_comma)} THEN right(token, 1)
        ELSE token END"""
    return _rewrite_matches(text, _LAX_TOKEN, "token", token_expr)


def _standardise_fragment(lenient: bool) -> str:
    """Convert an escape sequence or a run of characters in a string to standard JSON."""

    def unicode_escape(hex_digits: str) -> str:
        return f"concat('\\\\u', lpad({hex_digits}, 4, '0'))"

    octal = r"\\[0-7]"
    hexadecimal = r"\\x\p{XDigit}{2}"
    control = r"[\x00-\x1f]"
    escaped_apostrophe = literal("\\'")
    return f"""CASE
        WHEN {matches("piece", octal)} THEN {unicode_escape("substr(piece, 2)")}
        WHEN {lenient} AND {matches("piece", hexadecimal)} THEN {unicode_escape("substr(piece, 3)")}
        WHEN piece = '"' OR {lenient} AND {matches("piece", control)}
            THEN {unicode_escape("hex(ascii(piece))")}
        WHEN piece = {escaped_apostrophe} THEN right(piece, 1)
        ELSE piece END"""


def _rewrite_matches(
    text: str, pattern: str, lambda_var: str, rewrite_expr: str
) -> str:
    tokens = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return f"array_join(transform({tokens}, {lambda_var} -> {rewrite_expr}), '')"
