import re
import uuid
from dataclasses import replace
from functools import partial

import pytest

from lakeward.functions.cipher import FieldCipher, Rekey
from lakeward.jobs.tables import merge_daily, rotate_key
from lakeward.operators.merge import Edits
from lakeward.session import run_concurrently
from lakeward.sinks import tables
from lakeward.sinks.catalog import CatalogTable
from lakeward.sinks.logs import FolderLog
from lakeward.sinks.tables import ParquetTable
from tests.helpers import SMALL, START, assert_same_rows, collect_rows
from tests.model.aes import encrypt

SPEC_PARTITIONED_BY_A = replace(SMALL, partition_by=["a"], key=())


def changes(spark, *events):
    """Build a CDC DataFrame from ``(position, row_kind, id, a)`` tuples."""
    rows = [
        (kind, (key, a, None), [position], START) for position, kind, key, a in events
    ]
    row_type = SMALL.row_type.simpleString()
    schema = f"row_kind string, row {row_type}, position array<long>, appended_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def read_values_by_key(table):
    return {key: a for key, a, _ in collect_rows(table.read())}


def edits(table, **new_ids):
    """Build edits for rows whose ``a`` is in ``new_ids``, setting the new id and ``a='fixed'``."""
    map_args = ", ".join(f"'{a}', {key}L" for a, key in new_ids.items())
    new_row_expr = (
        f"named_struct('id', map({map_args})[a], 'a', 'fixed', 'b', b) AS new"
    )
    df = table.read(stamps=True).selectExpr(
        "struct(id, a, b) AS old", new_row_expr, "_stamp"
    )
    df = df.filter("new.id IS NOT NULL")
    return Edits(table.spark.createDataFrame(df.collect(), df.schema), table.parts())


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable.create(spark, f"{tmp_path}/table", SMALL)


@pytest.fixture
def in_catalog(spark):
    name = f"plain_{uuid.uuid4().hex}"
    spark.sql(f"""CREATE TABLE {name} (id bigint, a string, b string) USING parquet
        TBLPROPERTIES ('lakeward.required' = 'id')""")
    return CatalogTable(spark, name)


def test_merge_handles_out_of_order_and_replayed_batches_from_multiple_writers(
    spark, table
):
    early_df = changes(
        spark, (1, "+I", 1, "old"), (2, "+I", 2, "old"), (3, "+I", 3, "only")
    )
    late_df = changes(
        spark, (4, "+U", 1, "new"), (5, "-D", 2, None), (6, "-D", 9, None)
    )
    for batch_df in (late_df, early_df, early_df):
        ParquetTable(spark, table.folder.path).merge(batch_df)
        table.compact(force=batch_df is early_df)
    assert read_values_by_key(table) == {1: "new", 3: "only"}


def test_cdc_changes_take_precedence_over_dump_regardless_of_load_order(spark, table):
    dump_df = changes(spark, *((100, "+I", key, "dump") for key in (1, 2, 3)))
    table.merge(dump_df, from_dump=True)
    table.merge(changes(spark, (1, "+U", 1, "feed"), (2, "-D", 2, None)))
    table.compact(force=True)
    table.merge(dump_df, from_dump=True)
    assert read_values_by_key(table) == {1: "feed", 3: "dump"}


def test_amend_does_not_overwrite_concurrent_changes(spark, table):
    table.merge(changes(spark, (1, "+I", 1, "a"), (2, "+I", 2, "b"), (2, "+I", 4, "c")))
    table.merge(changes(spark, (3, "-D", 3, None)))
    pending_edits = edits(table, a=1, b=2, c=3)
    table.merge(changes(spark, (4, "+U", 1, "newer")))
    for _ in range(2):
        table.amend(pending_edits)
        assert read_values_by_key(table) == {1: "newer", 2: "fixed", 3: "fixed"}
    table.merge(changes(spark, (2, "+I", 2, "b"), (5, "-D", 3, None)))
    assert read_values_by_key(table) == {1: "newer", 2: "fixed"}


@pytest.mark.parametrize("kind", ["table", "in_catalog"])
def test_amend_skips_entire_key_update_on_conflicting_change(spark, request, kind):
    table = request.getfixturevalue(kind)
    rows = {1: "updated", 5: "deleted", 7: "blocked", 9: "behind", 11: "free"}
    table.merge(changes(spark, *((1, "+I", *row) for row in rows.items())))
    pending_edits = edits(table, updated=2, deleted=6, blocked=8, behind=7, free=12)
    table.merge(
        changes(spark, (2, "+U", 1, "newer"), (3, "-D", 5, None), (4, "+I", 8, "taken"))
    )
    table.amend(pending_edits)
    assert read_values_by_key(table) == {
        1: "newer",
        7: "blocked",
        8: "taken",
        9: "behind",
        12: "fixed",
    }


def test_concurrent_commits_all_succeed(spark, table):
    run_concurrently(
        spark,
        (partial(table.merge, changes(spark, (k, "+I", k, "x"))) for k in range(4)),
    )
    assert (len(table.parts()), len(read_values_by_key(table))) == (4, 4)


def test_failed_overwrite_preserves_existing_data(spark, table):
    table.merge(changes(spark, (1, "+I", 1, "kept")))
    failing_df = spark.range(9).selectExpr(
        "id", "IF(id = 8, raise_error('lost'), '') AS a", "'' AS b"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert read_values_by_key(table) == {1: "kept"}


def test_compaction_of_small_commits_is_deferred_until_max_pending(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING", 3)
    table.overwrite(
        spark.range(5000).selectExpr("id", "sha1(string(id)) AS a", "'' AS b")
    )
    part_counts = []
    for key in range(3):
        table.merge(changes(spark, (key, "-D", key, None)))
        table.compact()
        part_counts.append(len(table.parts()))
    assert part_counts == [2, 3, 1]
    assert sorted(read_values_by_key(table)) == list(range(3, 5000))


def test_compacted_table_is_plain_parquet_with_partition_pruning(
    spark, tmp_path, capsys
):
    table = ParquetTable.create(spark, str(tmp_path), SPEC_PARTITIONED_BY_A)
    for events in (
        [(1, "+I", 1, "north"), (1, "+I", 2, "south"), (1, "+I", 3, "north")],
        [(2, "-D", 3, "north"), (2, "+U", 1, "north")],
    ):
        table.merge(changes(spark, *events))
        table.compact(force=True)
    for df in (spark.read.parquet(str(tmp_path)), table.read()):
        assert_same_rows(df.select("id", "a"), [(1, "north"), (2, "south")])
        df.filter("a = 'south'").explain("formatted")
        assert re.search(r"PartitionFilters: .*= south", capsys.readouterr().out)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_merge_daily_is_idempotent_and_rewrites_only_affected_partitions(
    spark, scratch, tmp_path
):
    table = ParquetTable.create(spark, str(tmp_path), SPEC_PARTITIONED_BY_A)
    table.overwrite(
        changes(spark, (0, "+I", 1, "north"), (0, "+I", 2, "")).select("row.*")
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        merge_daily(changes(spark, (1, "+I", 3, "north")), table, scratch)
    assert {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) ^ files_before
    } == {"a=north"}
    assert read_values_by_key(table) == {1: "north", 2: "", 3: "north"}


def test_rotate_key_is_idempotent_for_table_and_quarantine(spark, table, tmp_path):
    # Both passphrases are made up for this test.
    old = FieldCipher("old-passphrase-1", "A")
    new = FieldCipher("new-passphrase-2", "A")
    source_rows = [
        (1, encrypt("x", old.passphrase), None),
        (2, "left plain", None),
        (3, None, None),
    ]
    quarantine = FolderLog(f"{tmp_path}/quarantine")
    for _ in range(2):
        rotate_key(
            spark.createDataFrame(source_rows, SMALL.schema),
            table,
            Rekey(old, new),
            quarantine,
            "r",
        )
    assert read_values_by_key(table) == {
        1: encrypt("x", new.passphrase),
        2: None,
        3: None,
    }
    assert_same_rows(quarantine.read(spark), [source_rows[1]])


def test_open_requires_existing_table_and_create_requires_empty_directory(
    spark, table, tmp_path
):
    assert ParquetTable(spark, table.folder.path).spec == SMALL
    with pytest.raises(ValueError, match="no table"):
        ParquetTable(spark, f"{tmp_path}/elsewhere")
    with pytest.raises(ValueError, match="not empty"):
        ParquetTable.create(spark, table.folder.path, SMALL)


def test_parquet_catalog_table_loads_by_name_and_merges_changes(spark, tmp_path):
    spark.sql(
        f"""CREATE TABLE lines (Id bigint, Area string, shardNo int, Note string) USING parquet
        PARTITIONED BY (Area, shardNo) LOCATION '{tmp_path}'
        TBLPROPERTIES ('lakeward.required' = 'Id', 'lakeward.columns' = 'Id,Area,shardNo,Note')"""
    )
    table = CatalogTable(spark, "lines", write_tasks=3)
    original_schema = spark.table("lines").schema
    assert table.spec.key == ("Id", "Area")
    assert list(table.spec.members.values()) == ["Id", "Area", "shardNo", "Note"]

    def merge_changes(*events):
        schema = (
            f"position int, row_kind string, row {table.spec.row_type.simpleString()}"
        )
        table.merge(
            spark.createDataFrame([(0, kind, row) for kind, *row in events], schema)
        )

    merge_changes(
        *(("+I", n, "big", 0, "old") for n in range(50)), ("+I", 1, "a", 1, "old")
    )
    files_before = set(tmp_path.glob("Area=big/*/*.parquet"))
    merge_changes(
        ("+U", 1, "a", None, "moved"),
        ("+I", 1, "", 2, "blank"),
        ("-D", 7, "b", 1, None),
    )
    assert len(files_before) == 3 and files_before == set(
        tmp_path.glob("Area=big/*/*.parquet")
    )
    assert_same_rows(
        table.read().filter("Area != 'big'"),
        [(1, "a", None, "moved"), (1, "", 2, "blank")],
    )
    merge_changes(("-D", 1, "a", 5, None), ("-D", 1, "", None, None))
    assert (spark.table("lines").count(), spark.table("lines").schema) == (
        50,
        original_schema,
    )


def test_rejects_missing_or_keyless_catalog_table(spark):
    spark.sql("CREATE TABLE keyless (id bigint) USING parquet")
    for name, expected_error in (("keyless", "no key"), ("absent", "no table")):
        with pytest.raises(ValueError, match=expected_error):
            CatalogTable(spark, name)


def test_non_plain_formats_use_single_merge_into_statement(
    spark, in_catalog, monkeypatch
):
    monkeypatch.setattr("lakeward.sinks.catalog.PLAIN_FORMATS", ())
    spark.sql(f"ALTER TABLE {in_catalog.name} RENAME TO plain")
    table = CatalogTable(spark, "plain", write_tasks=2)
    assert table.merge_statement("v").replace("`", "") == (
        "MERGE INTO plain AS target USING v AS source ON target.id = source.row.id"
        " WHEN MATCHED AND source.row_kind = '-D' THEN DELETE"
        " WHEN MATCHED THEN UPDATE SET"
        " target.id = source.row.id, target.a = source.row.a, target.b = source.row.b"
        " WHEN NOT MATCHED AND source.row_kind != '-D'"
        " THEN INSERT (id, a, b) VALUES (source.row.id, source.row.a, source.row.b)"
    )
    # Spark resolves the statement first, then fails because plain Parquet lacks MERGE INTO support.
    with pytest.raises(
        Exception, match="does not support MERGE INTO|MERGE INTO TABLE is not"
    ):
        table.merge(changes(spark, (1, "+I", 2, "x")))
