"""Check that parallel repair gives the same results as serial repair."""

import random

import pytest
from pyspark.sql import GroupedData

from lakeward.operators.merge import apply_changes, edits_to_changes, pack_rows
from lakeward.operators.repair import groups, lookup, replay, serial
from lakeward.operators.repair.serial import repair_in_order
from lakeward.operators.skew import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING
from lakeward.plans.lake import CUST_CONTACTS, CUST_INFO, Lake
from tests.helpers import (
    assert_same_rows,
    data_folder,
    delete,
    collect_rows,
    letter,
    messages,
    update,
)
from tests.model.expected import rows_of
from tests.model.lake import (
    COLUMNS,
    CONTACTS,
    SerialRepairTable,
    RepairRequest,
    get_primary_key,
)


def make_contact(cust_id, name=None, kind=None, region="R1", value=None):
    return dict(zip(COLUMNS[CONTACTS], (cust_id, 1, region, kind, name, value, None)))


def rename(old_name, new_name, **before_fields):
    return update(
        {"CONTACT_NAME": old_name, **before_fields}, {"CONTACT_NAME": new_name}
    )


@pytest.fixture
def check(spark, scratch):
    """Provide a function that runs repairs, checks them against the model and returns outcomes."""

    def repair_and_verify(rows, changes, retry=False):
        envelopes = [letter(change, CONTACTS) for change in changes]
        table_df = spark.createDataFrame(rows, CUST_CONTACTS.row_type)
        requests_df = lookup.build_repair_requests(
            lookup.parse_dead_letters(messages(spark, envelopes)), CUST_CONTACTS
        )
        repairs = repair_in_order(requests_df, table_df, CUST_CONTACTS, scratch, retry)
        detail_column = "repaired_in_pass" if retry else "row_key"
        outcomes = collect_rows(
            repairs.outcomes.orderBy("msg_offset").select("outcome", detail_column)
        )

        model = SerialRepairTable(
            CONTACTS, {get_primary_key(CONTACTS, row): row for row in rows}
        )
        model_requests = [RepairRequest(None, envelope) for envelope in envelopes]
        if retry:
            assert outcomes == list(model.handle_with_retries(model_requests).values())
        else:
            model_outcomes = map(model.handle, model_requests)
            assert outcomes == [
                (outcome, key and "|".join(map(str, key)))
                for outcome, key in model_outcomes
            ]
        changes = edits_to_changes(repairs.edits, CUST_CONTACTS)
        changes = changes.selectExpr("*", "row_kind != '-D' AS position")
        assert_same_rows(
            apply_changes(table_df, changes, CUST_CONTACTS), rows_of(model.rows)
        )
        return [outcome for outcome, _ in outcomes]

    return repair_and_verify


@pytest.fixture
def always_grouped(monkeypatch):
    """Force grouping even for small inputs, and replay almost every group separately."""
    monkeypatch.setattr(lookup, "MAX_PUSHED_LOOKUPS", 0)
    monkeypatch.setattr(replay, "FEW_ROWS", 1)
    monkeypatch.setattr(replay, "cores", lambda df: 16)


def generate_repair_scenario(seed, row_count, dead_letter_count):
    rng = random.Random(seed)
    values = {
        "CUST_ID": [str(n) for n in range(row_count)],
        "REGION_CODE": ["R1", "R2"],
        "CONTACT_TYPE": ["a", "b", "c"],
        "CONTACT_NAME": [f"n{n}" for n in range(row_count)],
    }

    def random_image():
        columns = rng.choices(list(values), [3, 1, 1, 4], k=rng.choice([1, 1, 2]))
        return {column: rng.choice(values[column]) for column in columns}

    rows = [
        make_contact(
            cust_id, *map(rng.choice, map(values.get, ("CONTACT_NAME", "CONTACT_TYPE")))
        )
        for cust_id in range(row_count)
    ]
    change_factories = rng.choices(
        [
            lambda: delete(**random_image()),
            lambda: update(random_image(), random_image()),
        ],
        [1, 9],
        k=dead_letter_count,
    )
    return rows, [make_change() for make_change in change_factories]


def test_each_dead_letter_sees_earlier_repairs(check):
    rows = [
        make_contact(1, "A"),
        make_contact(2, "twin"),
        make_contact(3, "twin"),
        make_contact(1, "X", region="R2"),
    ]
    steps = [
        (rename("B", "C"), "noMatch"),
        (rename("A", "B"), "repaired"),
        (rename("B", "C"), "repaired"),
        (rename("twin", "C"), "ambiguous"),
        (delete(CUST_ID="2"), "repaired"),
        (rename("twin", "C"), "repaired"),
        (delete(CONTACT_NAME="C"), "ambiguous"),
        (update({"CONTACT_NAME": "X"}, {"REGION_CODE": "R1"}), "keyConflict"),
        (update({"CUST_ID": "1", "REGION_CODE": "R1"}, {"CUST_ID": "2"}), "repaired"),
        (update({"CONTACT_NAME": "X"}, {"REGION_CODE": "R1"}), "repaired"),
        (delete(), "emptyImage"),
        (delete(COLOUR="red"), "badImage"),
    ]
    assert check(rows, [change for change, _ in steps]) == [
        outcome for _, outcome in steps
    ]


def test_non_selective_lookup_can_resolve_to_single_row(
    check, monkeypatch, always_grouped
):
    monkeypatch.setattr(groups, "MAX_PRECISE_MATCHES", 2)
    rows = [
        make_contact(n, kind="a" if n < 5 else None, value="b" if n > 2 else None)
        for n in range(6)
    ]
    rows += [make_contact(n, "bystander") for n in range(6, 12)]
    changes = [delete(CUST_ID=str(cust_id)) for cust_id in range(4)]
    changes += [
        delete(CONTACT_TYPE="a"),
        delete(CONTACT_VALUE="b"),
        delete(REGION_CODE="R1"),
    ]
    assert check(rows, changes) == ["repaired"] * 6 + ["ambiguous"]


@pytest.mark.parametrize(
    ("seed", "retry", "rows"), [(1, False, 150), (2, True, 150), (4, False, 900)]
)
def test_interdependent_repairs_across_many_buckets(
    check, setting, always_grouped, seed, retry, rows
):
    setting(BROADCAST_ROWS_SETTING, 0 if retry else 1000)
    assert len(set(check(*generate_repair_scenario(seed, rows, 400), retry))) == 4


def test_interdependent_repairs_across_slices(check, monkeypatch):
    monkeypatch.setattr(serial, "slice_rows", lambda df: 20)
    assert len(set(check(*generate_repair_scenario(3, 30, 50), retry=True))) == 4


def test_hot_row_repairs_are_limited_to_one_slice_per_task(check, setting, monkeypatch):
    setting(SLICE_ROWS_SETTING, 100)
    max_group_sizes = []

    def spy_replay_groups(dead_letters_df, *args):
        max_group_sizes.append(
            dead_letters_df.groupBy("group")
            .count()
            .selectExpr("nvl(max(count), 0)")
            .first()[0]
        )
        return replay.replay_groups(dead_letters_df, *args)

    monkeypatch.setattr(serial, "replay_groups", spy_replay_groups)
    renames = [rename(f"n{step}", f"n{step + 1}") for step in range(400)]
    renames_with_duplicate_and_gap = [
        *renames[:100],
        renames[99],
        *renames[100:320],
        *renames[321:],
    ]
    outcomes = check(
        [make_contact(1, "n0"), make_contact(2, "n380")], renames_with_duplicate_and_gap
    )
    assert outcomes.count("repaired") == 340
    assert max(max_group_sizes) == 100


def test_independent_repairs_are_sent_to_python_in_small_buckets(
    spark, scratch, monkeypatch
):
    bucket_sizes = []
    original_apply = GroupedData.applyInArrow
    count = 15_000

    def spy_apply_in_arrow(grouped_data, *args):
        bucket_sizes.extend(size for _, size in grouped_data.count().collect())
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    table_df = spark.createDataFrame(
        [make_contact(n) for n in range(count)], CUST_CONTACTS.row_type
    )
    deletes_df = messages(
        spark, [letter(delete(CUST_ID=str(n)), CONTACTS) for n in range(count)]
    )
    requests_df = lookup.build_repair_requests(
        lookup.parse_dead_letters(deletes_df), CUST_CONTACTS
    )
    outcomes_df = repair_in_order(
        requests_df, table_df, CUST_CONTACTS, scratch
    ).outcomes
    assert collect_rows(outcomes_df.groupBy("outcome").count()) == [("repaired", count)]
    assert sum(bucket_sizes) == 2 * count and max(bucket_sizes) < 11_000


def test_job_count_does_not_scale_with_key_change_chain_length(check, jobs_so_far):
    def count_jobs(length):
        key_changes = [
            update({"CUST_ID": str(n)}, {"CUST_ID": str(n + 1)}) for n in range(length)
        ]
        jobs_before = jobs_so_far()
        assert set(
            check([make_contact(n) for n in range(length)], key_changes[::-1])
        ) == {"repaired"}
        return jobs_so_far() - jobs_before

    assert count_jobs(1000) < 2 * count_jobs(125)


def test_mistyped_dead_letters_with_one_common_value_do_not_merge_groups(
    spark, scratch
):
    lake = Lake(spark, data_folder("sf0.1"))
    mistyped = [
        delete(ID_TYPE="NATIONAL", CUST_LEVEL="99"),
        delete(ID_TYPE="TYPO", CUST_LEVEL="1"),
    ]
    mistyped_df = lookup.parse_dead_letters(
        messages(spark, [letter(m, CUST_INFO.name) for m in mistyped])
    )
    requests_df = lookup.build_repair_requests(
        lake.letters().unionByName(mistyped_df), CUST_INFO
    )
    rows_df = pack_rows(lake.stored(CUST_INFO), CUST_INFO)
    repair_lookup = lookup.Lookup(requests_df, CUST_INFO, scratch)
    dead_letters_df, rows_df = groups.RepairScope(
        repair_lookup, rows_df, scratch
    ).grouped()
    members_df = dead_letters_df.select("group", "letter").union(
        rows_df.select("group", "key_0").distinct()
    )
    assert max(size for _, size in members_df.groupBy("group").count().collect()) < 100


@pytest.mark.parametrize(
    "image", [{}, {"CONTACT_NAME": None}, {"cust_id": "1"}, {"CUST_ID": "x"}]
)
def test_scan_rejects_empty_or_invalid_image(spark, image):
    with pytest.raises(ValueError, match="the image has"):
        lookup.scan_matching(
            spark.createDataFrame([], CUST_CONTACTS.row_type), CUST_CONTACTS, image
        )
