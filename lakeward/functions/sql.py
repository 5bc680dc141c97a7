"""Small pieces of SQL text that the other builders share."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

# Padding around a value is any character up to U+0020.
PADDING = "".join(map(chr, range(0x21)))

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def literal(text: str) -> str:
    """A string literal that means exactly ``text``; ``$`` would invite variable substitution."""
    escaped = (
        f"\\u{ord(char):04x}" if char in "\\'$" or char < " " else char for char in text
    )
    return f"'{''.join(escaped)}'"


def literals(texts: Iterable[str]) -> str:
    return ", ".join(map(literal, texts))


def timestamp_literal(time: datetime) -> str:
    """A literal of a UTC timestamp without zone. A time without zone is taken as UTC."""
    if time.tzinfo:
        time = time.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ'{time.isoformat(sep=' ')}'"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def field(struct: str, name: str) -> str:
    return f"{struct}.{identifier(name)}"


def fields(struct: str, names: Iterable[str]) -> list[str]:
    return [field(struct, name) for name in names]


def named_struct(values: Mapping[str, str]) -> str:
    pairs = (f"{literal(name)}, {value}" for name, value in values.items())
    return f"named_struct({', '.join(pairs)})"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once however it is used.

    SQL has no local variables, but a fold over nothing hands its start value to its last step.
    """
    return f"aggregate(array(), {value}, ({name}, _none) -> {name}, {name} -> {body})"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def first_matching_label(
    labels: Iterable[tuple[str, str]], otherwise: str = "NULL"
) -> str:
    """The label of the first ``(label, condition)`` pair whose condition holds."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in labels
    )
    return f"CASE {branches} ELSE {otherwise} END"


def names_where(conditions: Mapping[str, str]) -> str:
    """The names whose condition holds, joined by commas; null if there is none."""
    names = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {', '.join(names)}), '')"


def join_as_text(values: Iterable[str]) -> str:
    """Values as one readable text, such as ``7|2|R01`` for a composite key."""
    return (
        f"concat_ws('|', {', '.join(f'CAST({value} AS STRING)' for value in values)})"
    )


def matches(text: str, pattern: str) -> str:
    """Whether the whole text fits a Java regular expression."""
    whole = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(whole)})"


def regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trim_padding(text: str) -> str:
    return f"btrim({text}, {literal(PADDING)})"


def to_micros(time: str) -> str:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's zone is."""
    return f"(({time} - {_EPOCH}) DIV {_MICROSECOND})"


def from_micros(count: str) -> str:
    """The inverse of ``micros``."""
    return f"({_EPOCH} + {count} * {_MICROSECOND})"


def period_start(time: str, seconds: int) -> str:
    """The start of the period of ``seconds`` that a timestamp without zone falls into."""
    excess = f"pmod({to_micros(time)}, {seconds * 1_000_000}L)"
    return f"({time} - {excess} * {_MICROSECOND})"
