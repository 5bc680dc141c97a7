"""Tests for envelope parsing, JSON repair and rewriting. All malformed payloads are synthetic."""

import random

import pytest

from lakeward.functions.cipher import Rekey
from lakeward.operators.envelopes import parse_envelopes, rewrite_envelopes
from tests.helpers import assert_same_rows, collect_rows, messages
from tests.model.text import JsonNumber, parse, salvage, text_of, to_json, drop_nulls

SALVAGE_CASES = {
    '{"A":"x"y"}': '{"A":"x‘y"}',
    '{"A":"say "hi" now","B":"1"}': '{"A":"say‘hi‘now","B":"1"}',
    '{"A":"x",y"}': '{"A":"x‘,y"}',
    '{"A":"p,"":""q","B":"1"}': '{"A":"p,‘‘:‘‘q","B":"1"}',
    r'{"A":"C:\data"}': r'{"A":"C:\\data"}',
    r'{"A":"a\qb\nc\\d"}': r'{"A":"a\\qb\nc\\d"}',
    r'{"A":"x"y","B":"a\/b"}': r'{"A":"x‘y","B":"a\\/b"}',
    'X"A":"1"}': '{"A":"1"}',
    '{"A":"","B":"x""}': '{"A":"","B":"x‘"}',
}
INVALID_JSON_OBJECTS = [
    *[
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        '{}],"parts":[{},{}',
    ],
    *[
        "{'OP':'I'}",
        '{OP:"I"}',
        '{"OP":"I",}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1.5}',
    ],
    *[
        '{"a":"\t"}',
        r'{"a":"\1"}',
        '{"a":{"b":tru}}',
        '{"After":{"b":"1" "c":"2"}}',
        "{/**/}",
    ],
]
LENIENT_JSON_CASES = {
    "{'OP':'say \"hi\", it\\'s {me},'}": 'say "hi", it\'s {me},',
    '{ OP : "a, b: c,]", PK:{ID:[1e3,true,],},}': "a, b: c,]",
    r'{"OP":"\101\7\x42\\101"}': "\x0101\x07B\\101",
    '{"OP":"two\nlines "}': "two\nlines ",
}


def parsed(spark, payloads, *columns, **options):
    df = parse_envelopes(messages(spark, payloads), **options)
    return collect_rows(df.orderBy("msg_offset").selectExpr(*columns))


def random_value(rng, depth=0):
    strings = [
        "",
        "OP",
        "a",
        ':null,"',
        '{"a":null}',
        "\\",
        "é\n",
        ":1.50,",
        "[",
        "名😀",
    ]
    numbers = ["0", "-0", "7", "1.50", "1e3", "-2.5E-999", "9" * 38, "1" + "0" * 40]
    type_index = rng.randrange(5 if depth < 3 else 3) if depth else 4
    if type_index < 3:
        return rng.choice(
            [strings, list(map(JsonNumber, numbers)), [None, None, True]][type_index]
        )
    children = [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return (
        children
        if type_index == 3
        else {rng.choice([*strings, "After"]): child for child in children}
    )


def matches_json_text(value, text):
    """Check that ``text`` matches ``value``: exactly for scalars, after normalizing nested JSON."""
    if isinstance(value, dict | list):
        text = to_json(parse(f'{{"value":{text}}}')["value"])
    return text == text_of(value)


def test_repairs_known_malformed_payloads(spark):
    assert parsed(spark, SALVAGE_CASES, "status", "text") == [
        ("repaired", t) for t in SALVAGE_CASES.values()
    ]


def test_valid_payload_requires_single_standard_json_object(spark):
    statuses = parsed(
        spark, [*INVALID_JSON_OBJECTS, " {} \n", None], "status", salvage_passes=0
    )
    assert statuses == [("malformed",)] * len(INVALID_JSON_OBJECTS) + [
        ("valid",),
        (None,),
    ]


def test_second_salvage_pass_repairs_more_payloads(spark):
    payloads = ['{"A":"x",y"z"}', '{"A":"x"']
    assert parsed(spark, payloads, "passes", "text") == [
        (None, text) for text in payloads
    ]
    assert parsed(spark, payloads, "passes", "text", salvage_passes=3) == [
        (2, '{"A":"x‘,y‘z"}'),
        (None, '{"A":"x"'),
    ]


def test_salvage_matches_reference_model_on_fuzzed_payloads(spark):
    rng = random.Random(5)
    fragments = [
        '"',
        '":"',
        '","',
        ",",
        "}",
        ":",
        "\\",
        " ",
        "\x0b",
        "n",
        "é",
        "7",
        "²",
        "'",
        "\u00a0",
    ]
    bodies = ("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(6000))
    payloads = [text for body in bodies if parse(text := f'{{"A":"{body}"}}') is None]
    expected = (
        salvage(text) if parse(salvage(text)) is not None else None for text in payloads
    )
    assert_same_rows(
        parsed(spark, payloads, "payload", "IF(status = 'repaired', text, NULL)"),
        zip(payloads, expected),
    )


def test_parse_and_rewrite_preserve_literal_text(spark):
    rng = random.Random(6)
    envelopes = [random_value(rng) for _ in range(1500)]
    payloads = list(map(to_json, envelopes))
    parsed_rows = parsed(spark, payloads, "envelope.OP", "envelope.After")
    for envelope, (op, image) in zip(envelopes, parsed_rows):
        after, parsed_fields = envelope.get("After"), dict(image or [])
        assert matches_json_text(envelope.get("OP"), op)
        assert (image is not None) == isinstance(after, dict)
        if image is not None:
            assert parsed_fields.keys() == after.keys()
            assert all(
                matches_json_text(after[name], text)
                for name, text in parsed_fields.items()
            )
    rewritten_df = rewrite_envelopes(messages(spark, payloads), Rekey(), 0).select(
        "payload"
    )
    assert_same_rows(
        collect_rows(rewritten_df, ["payload"]),
        [(to_json(drop_nulls(e)),) for e in envelopes],
    )


def test_nested_value_serialization_is_independent_of_other_fields(spark):
    nested = '{ "b": "\\u0031", "a": ["2"] }'
    payloads = [
        f'{{"OP":{nested},"After":{{"ID":{n},"A":{nested}}}}}' for n in ('"1"', 1, 1.5)
    ]
    assert set(parsed(spark, payloads, "envelope.OP", "envelope.After.A")) == {
        ('{"a":["2"],"b":"1"}',) * 2
    }


def test_preserves_string_starting_with_number_marker(spark):
    ((marker,),) = parsed(spark, ['{"After":{"N":1.50}}'], "mark")
    payload = f'{{"After":{{"A":"{marker}12","N":1.50}}}}'
    assert parsed(spark, [payload], "map_values(envelope.After)") == [
        ([f"{marker}12", "1.50"],)
    ]
    assert (
        rewrite_envelopes(messages(spark, [payload]), Rekey(), 0).first().payload
        == payload
    )


def test_duplicate_json_keys_use_last_value(spark):
    payloads = [
        '{"OP":"I","OP":"U","After":{"A":"1","A":"2"}}',
        '{"OP":"I","OP":null,"After":{}}',
    ]
    assert parsed(spark, payloads, "envelope.OP", "envelope.After.A") == [
        ("U", "2"),
        (None, None),
    ]


def test_lenient_parsing_is_lossless_and_precedes_salvage(spark):
    other_cases = {'{"OP":"I"}': ("valid", "I"), '{"OP":"a"b"}': ("repaired", "a‘b")}
    other_cases |= dict.fromkeys(
        ["{,}", "{OP:I}", "{'OP':'I'", '{"a":[1,,]}'], ("malformed", None)
    )
    assert parsed(
        spark,
        [*LENIENT_JSON_CASES, *other_cases],
        "status",
        "envelope.OP",
        lax=True,
        loose=True,
    ) == [
        *(("lax", value) for value in LENIENT_JSON_CASES.values()),
        *other_cases.values(),
    ]


def test_raw_control_characters_and_hex_escapes_require_loose_mode(spark):
    payloads = ['{"OP":"a\tb"}', "{OP:'a\nb'}", r'{"OP":"C:\x42"}', r"{OP:'\107',}"]
    assert parsed(spark, payloads, "status", "envelope.OP", lax=True) == [
        *[("malformed", None)] * 2,
        ("repaired", r"C:\x42"),
        ("lax", "\x0107"),
    ]


def test_long_values_are_not_truncated(spark):
    long_value = 'a "b" \\d ' * 50_000
    (row,) = parsed(
        spark, [f'{{"x":null,"OP":"{long_value}."}}'], "status", "envelope.OP"
    )
    assert row == ("repaired", "a‘b‘\\d " * 50_000 + ".")


def test_rejects_negative_salvage_passes(spark):
    with pytest.raises(ValueError, match="negative"):
        parse_envelopes(messages(spark, []), salvage_passes=-1)
