"""Physical plan checks: no cross joins, one parse per message, pushdown and column pruning."""

import pytest

from lakeward.operators.merge import pack_rows
from lakeward.operators.repair.lookup import (
    Lookup,
    parse_dead_letters,
    build_repair_requests,
)
from lakeward.plans import logs, merges, messages, repairs, reports
from lakeward.plans.lake import CUST_INFO, Lake
from tests import helpers
from tests.helpers import data_folder, delete, letter


@pytest.fixture
def explained(spark, capsys, monkeypatch):
    monkeypatch.setattr(Lake, "finished", lambda lake, df: df)

    def explain(plan):
        plan(spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "plan",
    [
        messages.check_complete,
        merges.net_changes,
        merges.latest_per_key,
        reports.stale_overwrites,
    ],
)
def test_filters_do_not_duplicate_parsing(explained, plan):
    plan_text = explained(plan)
    assert plan_text.count("maxNumLen") == 1
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "plan",
    [repairs.count_matches, logs.consumer_lag, logs.offset_gaps, reports.orphan_rows],
)
def test_plans_use_only_equi_joins_and_no_single_partition_exchange(explained, plan):
    plan_text = explained(plan)
    assert not any(
        keyword in plan_text
        for keyword in ("NestedLoop", "Cartesian", "SinglePartition")
    )


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [
        (repairs.scan_matching, ["EqualTo(id_type,PASSPORT)", "EqualTo(cust_level,3)"]),
        (merges.table_as_of, ["EqualTo(topic,cust_info)", "LessThan(appended_at,"]),
        (logs.read_partition, ["EqualTo(partition_id,0)"]),
    ],
)
def test_filters_are_pushed_down(explained, plan, pushed):
    plan_text = explained(plan)
    assert all(predicate in plan_text for predicate in pushed)


def test_changes_are_reduced_per_key_before_shuffle(explained):
    assert "row_number(), 1, Partial" in explained(merges.net_changes)


def test_small_lookup_filters_pruned_scan_before_shuffle(spark, scratch, capsys):
    dead_letters_df = parse_dead_letters(
        helpers.messages(spark, [letter(delete(CUST_NAME="A"), "cust_info")])
    )
    lookup = Lookup(
        build_repair_requests(dead_letters_df, CUST_INFO), CUST_INFO, scratch
    )
    packed_df = pack_rows(
        Lake(spark, data_folder("sf0.001")).stored(CUST_INFO), CUST_INFO
    )
    lookup.probes_of(packed_df).explain("formatted")
    plan_text = capsys.readouterr().out
    assert "ReadSchema: struct<cust_id:bigint,cust_name:string>" in plan_text
    assert (
        "BroadcastHashJoin LeftSemi" in plan_text and "SortMergeJoin" not in plan_text
    )
    assert "EqualTo(cust_name,A)" in plan_text


def test_start_offsets_are_pushed_down_without_shuffling_payloads(explained, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = explained(logs.start_from)
    assert "GreaterThanOrEqual(msg_offset," in plan_text.partition("PushedFilters")[2]
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "plan", [logs.offset_gaps, logs.consumer_lag, reports.approx_hot_keys]
)
def test_offset_and_key_reports_do_not_read_payloads(explained, plan):
    assert "payload" not in explained(plan)
