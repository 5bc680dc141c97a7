import pytest
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lakeward import TableSpec


def schema(*required):
    names = ["REGION", "ID", "LINE", "ID_TYPE"]
    fields = [StructField(name, StringType(), name not in required) for name in names]
    return StructType(fields).add("TAGS", ArrayType(StringType()))


@pytest.mark.parametrize(
    ("partition_by", "key"),
    [
        ([], ("ID",)),
        (["REGION"], ("REGION", "ID")),
        (["ID_bucket", "shard_no"], ("ID",)),
        (["ID_TYPE"], ("ID",)),
    ],
)
def test_key_is_required_columns_plus_identifying_partition_fields(partition_by, key):
    assert TableSpec("t", schema("ID"), partition_by).key == key


@pytest.mark.parametrize(
    ("required", "options", "complaint"),
    [
        ((), {"partition_by": ["REGION"]}, "has no key"),
        (("ID", "LINE"), {"partition_by": ["ID_bucket"]}, "no plain column"),
        ((), {"key": ["TAGS"]}, "no plain column"),
        (("ID",), {"formats": {"ID": "colour"}}, "cannot hold"),
    ],
)
def test_rejects_invalid_specs(required, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec("t", schema(*required), **options)


def test_spec_json_round_trip():
    spec = TableSpec("t", schema(), ["REGION"], key=["LINE"], formats={"ID": "uuid"})
    assert TableSpec.from_json(spec.to_json()) == spec
