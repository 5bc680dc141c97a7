import json
from datetime import UTC, datetime, timedelta

import pytest

from lakeward.operators.offsets import StartPosition
from lakeward.sinks.logs import FolderLog, KafkaLog
from lakeward.sources.dumps import Dump, TextDumps
from lakeward.sources.logs import KafkaTopics, StoredLog, from_kafka
from lakeward.streaming.relay import CopyJob
from tests.helpers import (
    START,
    append_file,
    assert_same_rows,
    collect_rows,
    message,
    messages,
)


@pytest.fixture
def commits(spark, tmp_path):
    """Write commits for a consumer group rewound from offset 9 to 7 on partition 0."""
    rows = [("g", "small", 0, 9, START), ("g", "small", 0, 7, START + timedelta(1))]
    schema = (
        "group_id string, topic string, partition_id long,"
        " next_offset long, committed_at timestamp_ntz"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/commits")
    return f"{tmp_path}/commits"


@pytest.mark.parametrize(
    ("mode", "offsets"),
    [
        ("Earliest", [2, 5, 7, 8]),
        ("LATEST", []),
        ("timestamp", [8]),
        ("offsets", [5, 7, 8]),
        ("committedOffsets", [2, 7, 8]),
    ],
)
@pytest.mark.parametrize("most_pushed", [0, 1000])
def test_stored_log_start_modes(
    spark, tmp_path, monkeypatch, commits, mode, offsets, most_pushed
):
    monkeypatch.setattr("lakeward.sources.logs.MAX_PUSHED_OFFSETS", most_pushed)
    append_file(
        tmp_path / "log",
        [*(message(n, "") for n in (5, 7, 8)), message(2, "", partition=1)],
    )
    start = StartPosition(mode, START + timedelta(seconds=8), 3, "g", commits)
    log_df = StoredLog(f"{tmp_path}/log", start=start).read(spark)
    assert (
        sorted(offset for (offset,) in collect_rows(log_df.select("msg_offset")))
        == offsets
    )


def test_reads_log_partitioned_by_topic(spark, tmp_path):
    messages_df = messages(spark, ["a", "b"])
    messages_df.write.partitionBy("topic").parquet(f"{tmp_path}/log")
    source = StoredLog(f"{tmp_path}/log", ["small"])
    output = FolderLog(f"{tmp_path}/copy")
    CopyJob(source=source, output=output, checkpoint=f"{tmp_path}/checkpoint").catch_up(
        spark
    )
    assert_same_rows(source.read(spark), collect_rows(messages_df))
    assert_same_rows(output.read(spark), collect_rows(messages_df))


@pytest.mark.parametrize("mode", ["newest", "timestamp", "offsets", "committedoffsets"])
def test_rejects_unknown_or_incomplete_start_position(mode):
    with pytest.raises(ValueError, match="start mode"):
        StartPosition(mode)


def test_kafka_options(spark, commits):
    def get_options(mode, group="g", partition=0):
        start = StartPosition(mode, datetime(1970, 1, 2), 40, group, commits)
        return KafkaTopics("broker:9092", ["small"], partition, start).options(spark)

    assert get_options("latest", partition=None).items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "small"),
        ("startingOffsets", "latest"),
    }
    assert json.loads(get_options("earliest")["assign"]) == {"small": [0]}
    assert get_options("timestamp")["startingTimestamp"] == "86400000"
    configs = [
        get_options("offsets"),
        get_options("committedoffsets"),
        get_options("committedoffsets", "new"),
    ]
    assert [
        json.loads(config["startingOffsets"])["small"]["0"] for config in configs
    ] == [40, 7, -2]
    with pytest.raises(ValueError, match="needs a partition"):
        get_options("offsets", partition=None)


def test_kafka_records_round_trip(spark):
    record = ("small", 1, 5, START.replace(tzinfo=UTC), None, "é".encode())
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    assert collect_rows(from_kafka(spark.createDataFrame([record], schema))) == [
        ("small", 1, 5, START, None, "é")
    ]
    payloads = list(map(str, range(20)))
    outgoing_df = KafkaLog("broker:9092", "errors", 2).records(
        messages(spark, payloads).repartition(4)
    )
    assert outgoing_df.rdd.getNumPartitions() == 4
    assert_same_rows(
        outgoing_df.drop("headers"), [("errors", 2, payload) for payload in payloads]
    )
    kafka_df = outgoing_df.selectExpr(
        "*", "-1L AS offset", "now() AS timestamp", "binary(NULL) AS key"
    )
    ordered_df = from_kafka(kafka_df).orderBy(
        "appended_at", "partition_id", "msg_offset"
    )
    assert collect_rows(ordered_df.drop("topic")) == collect_rows(
        messages(spark, payloads).drop("topic")
    )


def test_lines_are_numbered_across_file_splits(spark, scratch, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 700)
    setting("spark.sql.files.openCostInBytes", 1)
    files = {2: [f"{n},é" for n in range(900)], 10: ["", "a\rb", "c\r"], 11: ["z"]}
    (tmp_path / "data").mkdir()
    for file_no, lines in files.items():
        (tmp_path / "data" / f"export {file_no}.txt").write_bytes(
            "\n".join(lines).encode()
        )
    source = TextDumps([Dump(7, f"{tmp_path}/data", f"{tmp_path}/fields")])
    numbered_df = source.numbered(scratch.save(source.read(spark)).rows, scratch)
    assert_same_rows(
        numbered_df.select("dump_id", "file_no", "line_no", "line_text"),
        [
            (7, file_no, *line)
            for file_no, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )
    with pytest.raises(ValueError, match="no field file"):
        source.field_lists(spark)


def test_rejects_field_file_inside_data_directory():
    with pytest.raises(ValueError, match="outside"):
        Dump(1, "/exports/a/", "/exports/a/fields.txt")
