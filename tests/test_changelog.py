import json

from lakeward.jobs.feeds import SplitFeed
from lakeward.operators.changelog import BY_NAME, Feed, validate_changes, validate_feeds
from lakeward.operators.envelopes import parse_envelopes
from lakeward.plans.lake import FEEDS
from lakeward.sinks.logs import FolderLog
from lakeward.sources.logs import MESSAGE_SCHEMA, StoredLog
from tests.helpers import (
    SMALL,
    START,
    assert_same_rows,
    delete,
    collect_rows,
    insert,
    message,
    messages,
    update,
)
from tests.model.lake import COLUMNS, Message
from tests.model.text import to_json
from tests.odd_lake import EdgeCaseLakeBuilder

FEED = Feed("small", SMALL)
KEY = {"ID": "1"}
FULL = {"ID": "1", "A": "a", "B": "b"}


def classify_payloads(spark, payloads, **options):
    """For each message, list each image's row kind if accepted, or its rejection reason."""
    changelog_df = validate_changes(
        parse_envelopes(messages(spark, payloads)), FEED, **options
    )
    results = [[] for _ in payloads]
    for offset, _, row_kind, status in sorted(
        collect_rows(
            changelog_df.select("msg_offset", "image_no", "row_kind", "verdict")
        )
    ):
        results[offset].append(row_kind if status == "accepted" else status)
    return results


def test_completeness_by_position(spark):
    cases = [
        (insert(**KEY), ["+I"]),
        (insert(A="a", B="b"), ["InsertOrUpBeforeRowDataLack"]),
        (update(FULL, FULL), ["-U", "+U"]),
        (update(KEY, KEY | {"A": "a"}), ["-U", "+U"]),
        (update(KEY, FULL | {"A": None}), ["-U", "rowDataLack"]),
        (update({"A": "a"}, FULL), ["InsertOrUpBeforeRowDataLack", "+U"]),
        (
            update({"A": "a"}, {"A": "a"}),
            ["InsertOrUpBeforeRowDataLack", "rowDataLack"],
        ),
        (update(KEY, FULL | {"Z": "z"}), ["-U", "extraColumns"]),
        (update({"ID": "abc"}, FULL), ["decodeError"]),
        (update(KEY, None), ["-U", "decodeError"]),
        (delete(**KEY), ["-D"]),
        (delete(A="a"), ["rowDataLack"]),
        (delete(), ["nullKey"]),
        ({"columnInfo": FULL}, ["missingOp"]),
        ({"OP": "i", "columnInfo": FULL}, ["unknownOp"]),
        ("{", ["malformedJson"]),
        (None, []),
    ]
    assert classify_payloads(spark, [payload for payload, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_validation_matches_reference_model_on_corrupted_messages(spark):
    # Simulate corruption by inserting or deleting JSON fragments at random positions.
    builder, rows = EdgeCaseLakeBuilder(seed=4), []
    fragments = [
        "",
        *'{}[]":,\\ 1-',
        "null",
        "1.50",
        '"A":',
        '"A":1,',
        "}]",
        "\x00",
        "\\u00e9",
    ]
    for offset in range(12_000):
        table = builder.random.choice(list(COLUMNS))
        text = to_json(builder.change(table, START))
        for _ in range(builder.random.randrange(3)):
            pos = builder.random.randrange(len(text) + 1)
            suffix = text[pos + builder.random.choice([0, 0, 1, 9]) :]
            text = text[:pos] + builder.random.choice(fragments) + suffix
        rows.append(message(offset, text, topic=table))
    validated_df = validate_feeds(
        parse_envelopes(spark.createDataFrame(rows, MESSAGE_SCHEMA)), FEEDS
    )
    expected_changes = (change for row in rows for change in Message(**row).changes)
    assert_same_rows(
        validated_df.select("payload", "row_kind", "verdict"),
        [
            (change.message.payload, change.kind, change.verdict)
            for change in expected_changes
        ],
    )


def test_completeness_by_name(spark):
    images = [KEY, FULL | {"A": None, "Z": "z"}, FULL | {"ID": None}]
    payloads = [
        *(update(KEY, image) for image in images),
        delete(ID="1", B="b"),
        delete(),
    ]
    assert [
        result[-1]
        for result in classify_payloads(spark, payloads, completeness=BY_NAME)
    ] == [
        "rowDataLack",
        "+U",
        "nullKey",
        "-D",
        "rowDataLack",
    ]


def test_key_change_deletes_old_key_only_if_both_images_are_accepted(spark):
    payloads = [
        update(KEY, {"ID": "2"}),
        update(KEY, {"ID": "01"}),
        update(KEY, {"ID": "2", "B": "b"}),
    ]
    assert classify_payloads(spark, payloads, delete_old_keys=True) == [
        ["-D", "+U"],
        ["-U", "+U"],
        ["-U", "rowDataLack"],
    ]


def test_split_feed_is_idempotent(spark, tmp_path):
    accepted = FolderLog(f"{tmp_path}/good")
    rejected = FolderLog(f"{tmp_path}/bad", "errors", 3)
    source = StoredLog(f"{tmp_path}/log")
    messages(spark, [insert(**FULL), delete(A="a")]).write.parquet(source.path)
    job = SplitFeed(
        source=source, feeds=[FEED], accepted=accepted, rejected=rejected, run_name="r"
    )
    for _ in range(2):
        job.run(spark)
    assert collect_rows(accepted.read(spark).select("row_kind", "small.*")) == [
        ("+I", 1, "a", "b")
    ]
    ((dead_letter, *topic_partition),) = collect_rows(
        rejected.read(spark).select("payload", "out_topic", "out_partition")
    )
    error_metadata = {"errorInfo": "rowDataLack", "tableLoader": "small"}
    assert json.loads(dead_letter) == delete(A="a") | error_metadata
    assert topic_partition == ["errors", 3]
