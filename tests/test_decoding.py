from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from lakeward import TableSpec
from lakeward.operators.changelog import Feed, decode_changes
from lakeward.operators.envelopes import parse_envelopes
from lakeward.plans.lake import CUST_DEVICES, CUST_INFO
from tests.helpers import collect_rows, insert, messages
from tests.model.lake import COLUMNS
from tests.model.text import decode, to_json
from tests.odd_lake import VALID_VALUES, INVALID_VALUES


def decode_images(spark, spec, images):
    parsed_df = parse_envelopes(
        messages(spark, [to_json(insert(**image)) for image in images])
    )
    decoded_df = (
        decode_changes(parsed_df, Feed("small", spec))
        .orderBy("msg_offset")
        .select("row")
    )
    return [row for (row,) in collect_rows(decoded_df)]


def build_single_field_images(spec, values_by_type):
    columns = COLUMNS[spec.name].items()
    return [
        {name.upper(): value}
        for name, data_type in columns
        for value in values_by_type.get(data_type, [])
    ]


@pytest.mark.parametrize("spec", [CUST_INFO, CUST_DEVICES], ids=lambda spec: spec.name)
def test_decodes_valid_values_and_rejects_invalid_values(spark, spec):
    valid_images = build_single_field_images(spec, VALID_VALUES)
    invalid_images = build_single_field_images(spec, INVALID_VALUES)
    expected = [decode(image, COLUMNS[spec.name]) for image in valid_images]
    assert None not in expected
    assert decode_images(spark, spec, valid_images + invalid_images) == expected + [
        None
    ] * len(invalid_images)


def test_decodes_deeply_nested_types(spark):
    schema_ddl = (
        "id tinyint not null, tags map<string, array<struct<at: date, n: smallint>>>"
    )
    spec = TableSpec("deep", StructType.fromDDL(schema_ddl))
    tags = [
        {"x": [{"N": "1"}, None], "y": None},
        {"x": [{"N": "40000"}]},
        {"x": [[]]},
        {"x": "[]"},
    ]
    assert decode_images(
        spark, spec, [{"ID": "1", "TAGS": value} for value in tags]
    ) == [
        {"id": 1, "tags": [("x", [{"at": None, "n": 1}, None]), ("y", None)]},
        *[None] * 3,
    ]


def test_zoned_timestamps_use_session_time_zone(spark):
    spec = TableSpec("zoned", StructType.fromDDL("at timestamp not null"))
    rows = decode_images(spark, spec, [{"AT": "2024-01-01 00:00:00"}])
    assert rows == [{"at": datetime(2024, 1, 1, 3, 30, tzinfo=UTC)}]
