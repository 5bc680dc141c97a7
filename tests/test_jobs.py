"""End-to-end job tests, from settings files to outputs. All passphrases are dummy test values."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lakeward import cli
from lakeward.folders import Folder, create_shared_folder
from lakeward.operators.offsets import StartPosition
from lakeward.plans import __main__ as plans_command
from lakeward.settings import SettingsError, build
from lakeward.sinks.logs import FolderLog
from lakeward.sinks.tables import ParquetTable
from lakeward.sources.logs import KafkaTopics, StoredLog
from lakeward.streaming.ingest import IngestJob, Route
from lakeward.streaming.relay import CopyJob, DropResendsJob
from lakeward.streaming.repair import RepairJob
from lakeward.streaming.runner import run_until_caught_up
from lakeward.streaming.views import CommitDeltasJob
from tests.helpers import (
    SMALL,
    append_file,
    assert_same_rows,
    data_folder,
    delete,
    collect_rows,
    insert,
    letter,
    message,
    update,
)
from tests.model.aes import encrypt

PASSPHRASE = "sixteen letters!"


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(job, **settings):
        (tmp_path / "settings.json").write_text(json.dumps(settings))
        flags = ["--until-caught-up"] if "checkpoint" in settings else []
        return cli.main([job, str(tmp_path / "settings.json"), *flags])

    return run_job


@pytest.fixture
def at(tmp_path):
    return lambda name: {"path": str(tmp_path / name)}


@pytest.fixture
def table(spark, command, at):
    spec = {"name": "small", "schema": "id bigint NOT NULL, a string, b string"}
    assert command("create-table", **at("table"), spec=spec) == 0
    return ParquetTable(spark, **at("table"))


@pytest.fixture
def ingest_settings(table, at, tmp_path):
    return {
        "source": at("log"),
        "routes": [{"topic": "small", "table": at("table")}],
        "dead_letters": at("dead"),
        "checkpoint": f"{tmp_path}/ingest",
    }


@pytest.fixture
def load_settings(table, at, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "fields").write_text("id, a ,B\n")
    dump = {
        "dump_id": 1,
        "data": f"{tmp_path}/dump",
        "field_file": f"{tmp_path}/fields",
    }
    return {
        "source": {"dumps": [dump]},
        "table": at("table"),
        "dead_letters": at("bad_lines"),
    }


def test_load_then_ingest_then_repair(
    spark, command, table, at, tmp_path, monkeypatch, ingest_settings, load_settings
):
    assert table.spec == SMALL
    monkeypatch.setenv("LAKE_PASSPHRASE", PASSPHRASE)
    rekey = {"encrypt": {"passphrase": {"env": "LAKE_PASSPHRASE"}, "fields": "B"}}
    (tmp_path / "dump" / "1.txt").write_text(
        "ID,A,B\n1,one,secret\n2,two,\n3,three,x\n4\n"
    )
    for _ in range(2):
        command("load-snapshot", **load_settings, forward=at("inserts"), rekey=rekey)
    errors_df = (
        FolderLog(**at("bad_lines")).read(spark).select("msg_offset", "error_info")
    )
    assert_same_rows(errors_df, [(1, "decodeError"), (5, "shortLine")])
    inserts = collect_rows(FolderLog(**at("inserts")).read(spark).select("payload"))
    assert len(inserts) == 4 and "secret" not in str(inserts)

    feed = [
        delete(ID="3"),
        update({"B": "secret"}, {"A": "patched"}),
        delete(A="nobody"),
    ]
    append_file(tmp_path / "log", [message(*entry) for entry in enumerate(feed)])
    ingest_settings["routes"][0]["rekey"] = rekey
    repair_settings = {
        "source": at("dead"),
        "tables": [at("table")],
        "escalations": at("stuck"),
    }
    for _ in range(2):
        command("ingest", **ingest_settings)
        command("repair", **repair_settings, checkpoint=f"{tmp_path}/repair")
    command("compact-table", table=at("table"))
    assert_same_rows(
        table.read(),
        [
            (1, "patched", encrypt("secret", PASSPHRASE)),
            (2, "two", encrypt("", PASSPHRASE)),
        ],
    )
    ((outcome, payload),) = collect_rows(
        FolderLog(**at("stuck")).read(spark).select("outcome", "payload")
    )
    assert (outcome, json.loads(payload)) == (
        "noMatch",
        feed[2] | {"errorInfo": "rowDataLack"},
    )


def test_repair_alongside_ingest_preserves_newer_changes(
    spark, table, at, tmp_path, ingest_settings
):
    batches = [
        [
            insert(ID="1", A="a"),
            insert(ID="2", A="b"),
            *(update({"A": a}, {"B": "fix"}) for a in "ab"),
        ],
        [insert(ID="2", A="newer"), insert(ID="3", A="c"), delete(A="c")],
    ]
    for batch_id, payloads in enumerate(batches):
        append_file(
            tmp_path / "log",
            [message(*entry) for entry in enumerate(payloads, 9 * batch_id)],
        )
    ingest_settings["source"]["files_per_batch"] = 1
    repair_job = RepairJob(
        source=StoredLog(**at("dead")),
        tables=[table],
        escalations=FolderLog(**at("stuck")),
        checkpoint=f"{tmp_path}/repair",
    )
    run_until_caught_up(spark, [build(spark, IngestJob, ingest_settings), repair_job])
    assert_same_rows(table.read(), [(1, "a", "fix"), (2, "newer", None)])
    assert not spark.streams.active


def test_forwarded_inserts_populate_another_table(
    spark, command, table, at, tmp_path, load_settings
):
    (tmp_path / "dump" / "2.txt").write_text("1,first,\n2,only,\n")
    (tmp_path / "dump" / "10.txt").write_text("1,last,\n")
    command("load-snapshot", **load_settings, forward=at("inserts"))
    replica = ParquetTable.create(spark, spec=SMALL, **at("copy"))
    IngestJob(
        source=StoredLog(**at("inserts")),
        routes=[Route("small", replica)],
        dead_letters=FolderLog(**at("dead")),
        checkpoint=f"{tmp_path}/ingest",
    ).catch_up(spark)
    for target_table in (table, replica):
        assert_same_rows(target_table.read(), [(1, "last", ""), (2, "only", "")])


def test_dump_files_can_arrive_out_of_order(command, table, tmp_path, load_settings):
    for name, text in (
        ("part10.txt", "1,late,\n"),
        ("part9.txt", "1,early,\n2,early,\n"),
    ):
        (tmp_path / "dump" / name).write_text(text)
        command("watch-snapshots", load=load_settings, checkpoint=f"{tmp_path}/watch")
    assert_same_rows(table.read(), [(1, "late", ""), (2, "early", "")])


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"chekpoint": "x"}, "unknown setting chekpoint"),
        ({"routes": [{"topic": "small"}]}, r"routes\[0\]: missing setting table"),
        (
            {"routes": [{"topic": "small", "table": {"path": "/nowhere"}}]},
            "there is no table",
        ),
        ({"routes": []}, "at least one route"),
        ({"source": {"path": "p", "partition": "0"}}, "source.partition: expected int"),
        ({"source": {"path": "p", "start": {"mode": "newest"}}}, "unknown start mode"),
        ({"source": {"path": "p", "topics": ["other"]}}, "does not read"),
        ({"checkpoint": {"env": "NO_SUCH_VARIABLE"}}, "is not set"),
        ({"order": "offset"}, "within a partition"),
        ({"interval_seconds": 0}, "must be positive"),
    ],
)
def test_rejects_invalid_settings(spark, ingest_settings, change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        build(spark, IngestJob, ingest_settings | change)


def test_cli_reports_missing_settings(command, capsys):
    assert command("ingest") == 2
    assert (
        "missing setting checkpoint, source, routes, dead_letters"
        in capsys.readouterr().err
    )


def test_source_type_is_inferred_from_settings(spark, ingest_settings):
    kafka_settings = {"servers": "broker:9092", "topics": ["small"]}
    job = build(spark, IngestJob, ingest_settings | {"source": kafka_settings})
    assert (job.source, job.interval_seconds) == (KafkaTopics(**kafka_settings), 10)


def test_latest_offsets_are_resolved_only_on_first_start(spark, at, tmp_path):
    source = StoredLog(**at("log"), start=StartPosition("latest"))
    job = CopyJob(
        source=source, output=FolderLog(**at("out")), checkpoint=f"{tmp_path}/copy"
    )
    for batch in (
        [message(5, "old")],
        [message(6, None), message(0, "new", partition=1)],
        [],
    ):
        append_file(tmp_path / "log", batch)
        job.catch_up(spark)
    assert_same_rows(
        job.output.read(spark).select("msg_offset", "payload"), [(6, None), (0, "new")]
    )


def test_job_resumes_from_offsets_committed_by_another_job(
    spark, command, at, tmp_path, ingest_settings
):
    append_file(tmp_path / "log", [message(4, insert(ID="1")), message(5, None)])
    command("ingest", **ingest_settings, progress=at("progress"), group="first")
    append_file(tmp_path / "log", [message(9, "unread")])
    start = {
        "mode": "committedOffsets",
        "group": "first",
        "commits": at("progress")["path"],
    }
    command(
        "copy",
        source=at("log") | {"start": start},
        output=at("out"),
        checkpoint=f"{tmp_path}/c",
    )
    assert collect_rows(FolderLog(**at("out")).read(spark).select("payload")) == [
        ("unread",)
    ]


def test_period_spanning_micro_batches_publishes_complete_deltas(
    spark, table, at, tmp_path
):
    job = CommitDeltasJob(
        source=StoredLog(**at("log"), files_per_batch=1),
        routes=[Route("small", table)],
        dead_letters=FolderLog(**at("dead")),
        report=f"{tmp_path}/deltas",
        checkpoint=f"{tmp_path}/ingest",
    )
    append_file(
        tmp_path / "log", [message(1, insert(ID="1")), message(2, insert(ID="2"))]
    )
    append_file(tmp_path / "log", [message(3, None)])
    append_file(
        tmp_path / "log",
        [message(4, delete(ID="1")), message(5, insert(ID="2", A="x"))],
    )
    job.catch_up(spark)
    deltas_df = job.result(spark).select("id", "change_kind", "changes", "new.a")
    assert collect_rows(deltas_df) == [(2, "insert", 2, "x")]


def test_running_job_waits_for_all_partitions_and_rejects_late_messages(
    spark, at, tmp_path
):
    settings = {
        "output": FolderLog(**at("out")),
        "checkpoint": f"{tmp_path}/checkpoint",
    }
    job = DropResendsJob(
        source=StoredLog(**at("log")), interval_seconds=0.1, **settings
    )

    def get_output_offsets():
        return sorted(
            offset
            for (offset,) in collect_rows(job.output.read(spark).select("msg_offset"))
        )

    append_file(
        tmp_path / "log",
        [message(1, "a", partition=1), message(5, "b"), message(9, "c")],
    )
    query = job.start(spark)
    try:
        query.processAllAvailable()
        assert get_output_offsets() == [1]
        append_file(
            tmp_path / "log",
            [message(4, "b", partition=1), message(6, "d", partition=1)],
        )
        query.processAllAvailable()
        query.processAllAvailable()
        assert get_output_offsets() == [1, 4, 6]
    finally:
        query.stop()
    job.catch_up(spark)
    assert get_output_offsets() == [1, 4, 6, 9]

    append_file(tmp_path / "log", [message(7, "late", partition=1)])
    with pytest.raises(
        StreamingQueryException, match="offset 7 of small.1 comes after"
    ):
        job.catch_up(spark)
    replace(job, accept_late=True).catch_up(spark)
    assert get_output_offsets() == [1, 4, 6, 7, 9]


def test_repairing_one_dead_letter_triggers_few_spark_jobs(
    spark, command, table, at, tmp_path, jobs_so_far
):
    table.overwrite(spark.createDataFrame([(1, "a", None)], SMALL.row_type))
    append_file(tmp_path / "dead", [message(0, letter(update({"A": "a"}, {"B": "b"})))])
    logs = {
        "source": at("dead"),
        "escalations": at("stuck"),
        "outcomes": at("outcomes"),
    }
    initial_job_count = jobs_so_far()
    command("repair", tables=[at("table")], checkpoint=f"{tmp_path}/repair", **logs)
    assert jobs_so_far() - initial_job_count <= 15
    assert collect_rows(table.read()) == [(1, "a", "b")]


def test_batch_jobs_are_idempotent(spark, command, table, at, tmp_path):
    feed = [insert(ID="1", A="a"), update({"ID": "1"}, {"ID": "1", "A": "b"}), "junk"]
    append_file(tmp_path / "log", [message(*entry) for entry in enumerate(feed)])
    dead_letters = (letter(update({"A": old}, {"A": new})) for old, new in ("bc", "cd"))
    append_file(
        tmp_path / "letters", [message(*entry) for entry in enumerate(dead_letters)]
    )
    spec = {"name": "small", "schema": "id bigint NOT NULL, a string, b string"}
    for name in ("repaired", "rotated"):
        command("create-table", **at(name), spec=spec)
    command("create-table", **at("daily"), spec=spec | {"partition_by": ["a"]})
    topic_settings = {"source": at("log"), "topic": "small", "table": at("table")}
    run_settings = {"source": at("log"), "run_name": "first"}
    feeds = [{"topic": "small", "spec": spec}]
    settings_by_job = {
        "history": topic_settings | {"output": at("history")["path"]},
        "backfill": topic_settings,
        "daily-merge": topic_settings
        | run_settings
        | {"table": at("daily"), "report": at("effects")},
        "bulk-repair": {
            "source": at("letters"),
            "table": at("table"),
            "target": at("repaired"),
        },
        "rotate-key": {
            "table": at("table"),
            "target": at("rotated"),
            "rekey": {"encrypt": {"passphrase": PASSPHRASE, "fields": "A"}},
            "quarantine": at("quarantine"),
            "run_name": "first",
        },
        "split-feed": run_settings
        | {"feeds": feeds, "accepted": at("yes"), "rejected": at("no")},
        "clean-feed": run_settings | {"output": at("clean")},
    }
    for job, settings in settings_by_job.items():
        assert [command(job, **settings), command(job, **settings)] == [0, 0]
    expected_values = {
        "history": ["a", "b"],
        "table": ["b"],
        "daily": ["a", "b"],
        "repaired": ["c"],
        "rotated": [encrypt("b", PASSPHRASE)],
    }
    for name, values in expected_values.items():
        assert_same_rows(
            ParquetTable(spark, **at(name)).read().select("a"), zip(values)
        )
    expected_counts = {"effects": 2, "quarantine": 0, "yes": 3, "no": 1, "clean": 2}
    assert {
        name: FolderLog(**at(name)).read(spark).count() for name in expected_counts
    } == expected_counts


def test_redrive_backfills_new_column_and_preserves_newer_changes(
    spark, command, at, tmp_path, ingest_settings
):
    extra_column_updates = [
        update({"ID": key}, {"ID": key, "A": "a", "B": "b", "C": "7"}) for key in "123"
    ]
    feed = [
        *extra_column_updates,
        insert(ID="2", A="newer", C="8"),
        delete(ID="3"),
        delete(A="keyless"),
    ]
    append_file(tmp_path / "log", [message(*entry) for entry in enumerate(feed)])
    command("ingest", **ingest_settings)
    logs = {"dead_letters": at("dead"), "still_rejected": at("still")}
    for _ in range(2):
        command(
            "redrive",
            table=at("table"),
            topic="small",
            column="c",
            column_type="int",
            **logs,
        )
        table_df = ParquetTable(spark, **at("table")).read()
        assert_same_rows(table_df, [(1, "a", "b", 7), (2, "newer", None, None)])
        rejected_df = (
            FolderLog(**at("still")).read(spark).select("msg_offset", "error_info")
        )
        assert collect_rows(rejected_df) == [(5, "rowDataLack")]


def test_plan_cli_writes_output_and_cleans_up_temp_folders(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(plans_command, "build_session", lambda name: spark)
    shared_root = Folder(
        spark, create_shared_folder(spark, "unused").path.rpartition("/")[0]
    )
    initial_entries = shared_root.names()
    plans_command.main(
        ["consumer_lag", data_folder("sf0.001"), "--output", f"{tmp_path}/lag"]
    )
    assert (
        shared_root.names() == initial_entries
        and spark.read.parquet(f"{tmp_path}/lag").count()
    )
