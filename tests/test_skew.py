"""Check that skew handling splits hot keys without changing results."""

import random

import pytest

from lakeward.operators import skew
from lakeward.operators.graphs import connected_components, resolve_chains
from tests.helpers import assert_same_rows, collect_rows
from tests.model.expected import grouped


@pytest.fixture(autouse=True)
def small_slices(setting):
    setting(skew.SLICE_ROWS_SETTING, 40)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    keys = [0] * 50 + list(range(100))
    return [
        (rng.choice(keys), [7, step], rng.choice([None, None, step % 97]))
        for step in range(4000)
    ]


def create_events_df(spark, events):
    return spark.createDataFrame(events, "key long, position array<long>, value long")


def test_sliced_window_aggregates_match_reference_loop(spark, scratch, events):
    agg_funcs = (skew.previous, skew.upcoming, skew.max_before, skew.sum_before)
    aggregates = {func.__name__: func("value") for func in agg_funcs}
    result_df = skew.with_window_aggregates(
        create_events_df(spark, events), ["key"], "position", aggregates, scratch
    )
    expected = []
    for rows in grouped(events, lambda event: event[0]).values():
        preceding = []
        for index, (_, position, value) in enumerate(rows):
            next_value = next(
                (row[2] for row in rows[index + 1 :] if row[2] is not None), None
            )
            prev_value, running_max = (
                (preceding[-1], max(preceding)) if preceding else (None, None)
            )
            expected.append(
                (position, prev_value, next_value, running_max, sum(preceding))
            )
            if value is not None:
                preceding.append(value)
    assert_same_rows(result_df.select("position", *aggregates), expected)


def test_hot_key_is_split_into_small_contiguous_slices(spark, scratch, events):
    sliced_df = skew._assign_slices(
        scratch.save(create_events_df(spark, events)), ["key"], "position", scratch
    )
    slice_ids = [
        slice_id
        for _, slice_id in sorted(
            collect_rows(sliced_df.filter("key = 0").select("position", "_slice"))
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < len(slice_ids) / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    events_df = create_events_df(spark, [*events, (None, [0], 1)])
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key long, tag string"
    )
    salted_df = skew.salted_join(events_df, lookup_df, ["key"], ["position"], how)
    assert_same_rows(salted_df, collect_rows(events_df.join(lookup_df, "key", how)))


def test_resolves_long_and_converging_chains(spark, scratch):
    chain = [(link, link + 1 if link < 99 else None, -link) for link in range(100)]
    converging = [(link, 50, 0) for link in range(100, 300)]
    links_df = spark.createDataFrame(
        chain + converging, "link long, successor long, value long"
    )
    assert_same_rows(
        resolve_chains(links_df, scratch).select("link", "value", "hops"),
        [(link, -99, 100 - link if link < 100 else 51) for link in range(300)],
    )


def test_connected_components_of_path_star_self_loop_and_pair(spark, scratch):
    edges = [(v, v + 1) for v in range(299)] + [(300, v) for v in range(301, 600)] * 2
    edges += [(600, 600), (601, 602), (602, 601)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    groups = grouped(
        collect_rows(components_df.select("vertex", "component")), lambda row: row[1]
    ).values()
    assert sorted(sorted(vertex for vertex, _ in group) for group in groups) == [
        list(range(300)),
        list(range(300, 600)),
        [600],
        [601, 602],
    ]
