"""Helpers for comparing results and building small test inputs."""

import json
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from lakeward import TableSpec
from lakeward.sources.logs import MESSAGE_SCHEMA
from tests.model.text import parse, to_json

START = datetime(2024, 5, 6)
SMALL = TableSpec(
    "small",
    StructType()
    .add("id", "long", nullable=False)
    .add("a", "string")
    .add("b", "string"),
)
ARROW_MESSAGES = pa.schema(
    [
        ("topic", pa.string()),
        ("partition_id", pa.int64()),
        ("msg_offset", pa.int64()),
        ("appended_at", pa.timestamp("us")),
        ("msg_key", pa.string()),
        ("payload", pa.string()),
    ]
)


def data_folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def collect_rows(df, json_columns=()):
    """Collect rows as tuples, normalizing key order and escaping in ``json_columns``."""

    def normalize(name, value):
        envelope = parse(value) if name in json_columns and value else None
        return value if envelope is None else to_json(envelope)

    return [
        tuple(normalize(*cell) for cell in row.items())
        for row in df.toArrow().to_pylist()
    ]


def assert_same_rows(actual, expected):
    def to_multiset(rows):
        return Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )

    actual, expected = to_multiset(
        actual if isinstance(actual, list) else collect_rows(actual)
    ), to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:2]}\n{len(missing)} missing rows: {missing[:2]}"
        )


def submit_selected_tests(request, run):
    """Yield ``run(name)`` futures, keyed by name, for the module's selected tests using a fixture.

    Several run concurrently, because each spends most of its time waiting on small Spark jobs.
    """
    items = (item for item in request.session.items if item.module is request.module)
    names = [
        item.callspec.params["name"]
        for item in items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run, name) for name in names}
    pool.shutdown(cancel_futures=True)


def run_sql(statement, data_dir):
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection.sql(statement).fetchall()


def message(offset, payload, seconds=None, partition=0, topic="small"):
    """Build a message dict timestamped ``seconds`` (default: ``offset``) after ``START``."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    appended_at = START + timedelta(seconds=offset if seconds is None else seconds)
    return dict(
        zip(
            ARROW_MESSAGES.names,
            (topic, partition, offset, appended_at, None, payload_text),
        )
    )


def messages(spark, payloads):
    rows = [message(offset, payload) for offset, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def append_file(log_dir, rows):
    """Append a Parquet file of messages to a log, with a later mtime than the previous files."""
    log_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(log_dir.iterdir()))
    path = log_dir / f"part-{file_index:04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, ARROW_MESSAGES), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)


def insert(**image):
    return {"OP": "I", "columnInfo": image}


def update(before, after):
    return {"OP": "U", "Before": before, "After": after}


def delete(**image):
    return {"OP": "D", "Before": image}


def letter(change, table="small"):
    return change | {"errorInfo": "rowDataLack", "tableLoader": table}
