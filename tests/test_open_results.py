"""Check approximate aggregates, samples and predictions against exact results."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeward.operators.damage import damage_clusters
from lakeward.operators.repair.lookup import parse_dead_letters
from lakeward.operators.repair.suggestions import suggest_matches
from lakeward.operators.skew import SLICE_ROWS_SETTING
from lakeward.plans import messages as message_plans
from lakeward.plans import repairs, reports
from tests.helpers import (
    SMALL,
    assert_same_rows,
    data_folder,
    delete,
    collect_rows,
    letter,
    messages,
)
from tests.model import expected
from tests.model.expected import grouped
from tests.model.lake import COLUMNS, INFO, LakeModel

HELD_OUT_FROM = datetime(2024, 5, 4)
FORECAST_DAY = datetime(2024, 5, 12)


@pytest.fixture(scope="module")
def large():
    return LakeModel(data_folder("sf0.1"))


def replace_table(folder, lake, table_name, rows):
    """Symlink the lake's tables into `folder`, replacing one table with `rows`."""
    for table in ("change_feed", "error_feed", "repair_reviews", INFO):
        source = f"{lake.folder}/{table}.parquet"
        target = folder / f"{table}.parquet"
        if table == table_name:
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(source)), target)
        else:
            target.symlink_to(source)
    return str(folder)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_keys(spark, large):
    messages_by_period = grouped(
        (m for m in large.messages() if m.msg_key is not None),
        lambda m: (m.topic, "all"),
    )
    messages_by_period |= grouped(
        sum(messages_by_period.values(), []),
        lambda m: (m.topic, f"{m.appended_at:%Y-%m-%d}"),
    )
    rows = collect_rows(reports.approx_changed_keys(spark, large.folder))
    assert {row[:2]: row[2] for row in rows} == {
        period: len(group) for period, group in messages_by_period.items()
    }
    assert all(
        is_close(row[3], len({m.msg_key for m in messages_by_period[row[:2]]}))
        for row in rows
    )


def test_hot_keys(spark, large):
    counts = Counter(
        (m.topic, m.msg_key) for m in large.messages() if m.msg_key is not None
    )
    totals = Counter(topic for topic, _ in counts.elements())
    rows = collect_rows(reports.approx_hot_keys(spark, large.folder))
    assert {row[:2] for row in rows} >= {
        k for k, n in counts.items() if n >= 0.01 * totals[k[0]]
    }
    for topic, key, estimate, total in rows:
        assert total == totals[topic]
        assert counts[topic, key] >= 0.005 * total
        assert abs(estimate - counts[topic, key]) <= 0.0025 * total


def test_lag_percentiles(spark, lake):
    timestamped = (m for m in lake.messages() if expected.source_time(m))
    messages_by_day = grouped(timestamped, lambda m: (m.topic, m.appended_at.date()))
    rows = collect_rows(reports.approx_lag_percentiles(spark, lake.folder))
    assert len(rows) == len(messages_by_day)
    for topic, day, count, *estimates, max_lag in rows:
        delays = (
            m.appended_at - expected.source_time(m) for m in messages_by_day[topic, day]
        )
        lags = sorted(delay // timedelta(milliseconds=1) for delay in delays)
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = (rank for rank, lag in enumerate(lags, 1) if lag == estimate)
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_lookup_selectivity(spark, large):
    columns = list(COLUMNS[INFO])[1:]
    customers = large.read(INFO)
    rows = collect_rows(reports.approx_lookup_selectivity(spark, large.folder))
    assert {row[0] for row in rows} == {
        *columns,
        *map(",".join, combinations(columns, 2)),
    }
    for column_names, count, estimate in rows:
        values = [tuple(map(row.get, column_names.split(","))) for row in customers]
        values = [value for value in values if None not in value]
        assert estimate <= count == len(values) and is_close(estimate, len(set(values)))


def test_dead_letter_sample_is_stratified_uniform_and_deterministic(
    spark, lake, setting
):
    population = grouped(
        expected.union_dead_letters(lake), lambda row: (row[0], row[5])
    )
    rows = collect_rows(reports.sample_dead_letters(spark, lake.folder))
    samples = grouped(rows, lambda row: (row[0], row[4]))
    relative_ranks = []
    for stratum, dead_letters in population.items():
        members = [
            (*row[:4], row[5], len(dead_letters), row[6]) for row in dead_letters
        ]
        assert (
            len(set(samples[stratum])) == len(samples[stratum]) == min(20, len(members))
        )
        relative_ranks += [
            (members.index(row) + 0.5) / len(members) for row in samples[stratum]
        ]
    assert 0.45 < sum(relative_ranks) / len(relative_ranks) < 0.55
    setting("spark.sql.shuffle.partitions", 7)
    assert_same_rows(reports.sample_dead_letters(spark, lake.folder), rows)


def test_suggestions_are_accurate_on_held_out_labels(spark, large, tmp_path):
    unmatched = (
        r for r, status, _ in expected.lookup_requests(large) if status == "noMatch"
    )
    is_held_out = {
        r.message.place: r.message.appended_at >= HELD_OUT_FROM
        for r in unmatched
        if r.table == INFO
    }
    rows = collect_rows(reports.suggest_repair_match(spark, large.folder))
    assert sorted((row[:2], row[2]) for row in rows) == sorted(is_held_out.items())
    assert all(row[4] is None if row[3] is None else 0 <= row[4] <= 1 for row in rows)

    reviews = sorted(
        large.read("repair_reviews"),
        key=lambda r: (r["reviewed_at"], r["cust_id"] or 0),
    )
    labels = {(r["partition_id"], r["msg_offset"]): r["cust_id"] for r in reviews}
    eval_pairs = [
        (labels[row[:2]], row[3]) for row in rows if row[2] and row[:2] in labels
    ]
    for has_customer, min_accuracy in ((True, 0.85), (False, 0.5)):
        hits = [
            label == prediction
            for label, prediction in eval_pairs
            if (label is not None) == has_customer
        ]
        assert sum(hits) > min_accuracy * len(hits)

    training_reviews = [
        r for r in reviews if not is_held_out.get((r["partition_id"], r["msg_offset"]))
    ]
    training_folder = replace_table(tmp_path, large, "repair_reviews", training_reviews)
    assert_same_rows(reports.suggest_repair_match(spark, training_folder), rows)


def test_forecast_beats_baselines_without_data_leakage(spark, large, tmp_path):
    counts = Counter(
        (m.topic, expected.period(m.appended_at, 3600)) for m in large.messages()
    )
    training_counts = Counter(
        m.topic for m in large.messages() if m.appended_at < FORECAST_DAY
    )
    rows = collect_rows(reports.forecast_feed_volume(spark, large.folder))
    assert len(rows) == 72 and all(
        row[2] == counts[row[:2]] and row[3] >= 0 for row in rows
    )
    error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    assert error < 0.7 * sum(
        abs(actual - training_counts[topic] / 144) for topic, _, actual, _ in rows
    )
    assert error < sum(
        abs(n - counts[topic, hour - timedelta(1)]) for topic, hour, n, _ in rows
    )

    history = [m for m in large.read("change_feed") if m["appended_at"] < FORECAST_DAY]
    forecast_df = reports.forecast_feed_volume(
        spark, replace_table(tmp_path, large, "change_feed", history)
    )
    assert_same_rows(
        forecast_df, [(topic, hour, 0, predicted) for topic, hour, _, predicted in rows]
    )


def test_clusters_cover_every_malformed_payload(spark, lake):
    rows = reports.cluster_malformed_payloads(spark, lake.folder).collect()
    malformed = [
        m.payload for m in lake.feed if m.payload is not None and m.envelope is None
    ]
    assert sum(row.messages for row in rows) == len(malformed) > 5 * len(rows)
    assert {row.example for row in rows} <= set(malformed)


def test_payloads_are_clustered_by_corruption_type(spark):
    # These malformed payloads are synthetic test data.
    cases = {
        "blank": ["", " \n"],
        "binary junk": ["�\x01abc", "\x02XY9"],
        "plain text": ["reader resumed at 17", "writer paused at 4"],
        "JSON, but no object": ['[{"OP":"U"}]', "[]"],
        "cut off": [
            '{"OP":"I","columnInfo":{"A":"x',
            '{"A":null,"PK":{},"After":{"B":"1","C":"yy',
        ],
        "quotes in a value": [
            '{"After":{"A":"x",y"z"}}',
            '{"OP":"I","PK":{"B":"1","A":"p",q"r"}}',
        ],
        "control character in a value": ['{"A":"x\ny"}', '{"B":"1","A":"p\tq"}'],
        "bad escape": [r'{"A":"x\1"}', r'{"B":"1","A":"\7"}'],
        "text after the object": ['{"A":"1"} ok', '{"B":{"C":"2"}} done'],
    }
    clusters_df = damage_clusters(messages(spark, sum(cases.values(), [])))
    repairable_types = (
        "quotes in a value",
        "control character in a value",
        "bad escape",
    )
    assert_same_rows(
        clusters_df.select("damage", "messages", "curable"),
        [(k, 2, 2 * (k in repairable_types)) for k in cases],
    )


def test_corruption_type_is_independent_of_nesting_depth(spark):
    payloads = [
        '{"A":"1","B":[' * n + "2" + '],"C":{}}' * n + " ok" for n in (3, 4, 6, 40)
    ]
    clusters_df = damage_clusters(messages(spark, payloads))
    assert collect_rows(clusters_df.select("damage", "messages")) == [
        ("text after the object", 4)
    ]


def test_suggests_match_for_typo_in_unique_value_but_not_common_value(spark, scratch):
    # The ID numbers and names are synthetic test data.
    id_numbers = [f"P{n * 7919**3 % 10**12:012d}" for n in range(300)]
    rows = [
        (n, id_number, "Ann Lee" if n % 3 else f"Bo {id_number[::-1]}")
        for n, id_number in enumerate(id_numbers)
    ]
    cases = [
        ({"A": f"{id_numbers[1][:4]}X{id_numbers[1][5:]}"}, 1),
        ({"A": id_numbers[2][1:]}, 2),
        (
            {
                "A": f"{id_numbers[4][:6]}{id_numbers[4][7]}{id_numbers[4][6]}{id_numbers[4][8:]}"
            },
            4,
        ),
        ({"A": f"{id_numbers[5]}7", "B": "Ann Lee"}, 5),
        ({"B": "Ann Lea"}, None),
        ({"A": "Q" * 13}, None),
    ]
    dead_letters_df = parse_dead_letters(
        messages(spark, [letter(delete(**image)) for image, _ in cases])
    )
    schema = "partition_id long, msg_offset long, reviewed_at timestamp_ntz, id long"
    reviews_df = spark.createDataFrame([], schema)
    table_df = spark.createDataFrame(rows, SMALL.row_type)
    suggestions_df = suggest_matches(
        dead_letters_df, table_df, SMALL, reviews_df, HELD_OUT_FROM, scratch
    )
    expected_matches = enumerate(key for _, key in cases)
    assert_same_rows(
        suggestions_df.select("msg_offset", "suggested_id"), expected_matches
    )


@pytest.mark.parametrize("slice_size", [100_000, 100], ids=["whole", "salted"])
def test_two_mistyped_common_values_identify_unique_row(
    spark, scratch, setting, slice_size
):
    setting(SLICE_ROWS_SETTING, slice_size)
    # The streets and names are synthetic. Each appears in 60 rows, but each pair is unique.
    tokens = [f"{n * 7919**3 % 10**12:012d}" for n in range(1, 61)]
    rows = [(n, f"Way {tokens[n // 60]}", f"Lee {tokens[n % 60]}") for n in range(3600)]
    target_rows = rows[::401]
    deletes = [
        delete(A=f"X{street[1:]}", B=name[:-1]) for _, street, name in target_rows
    ]
    dead_letters_df = parse_dead_letters(messages(spark, list(map(letter, deletes))))
    schema = "partition_id long, msg_offset long, reviewed_at timestamp_ntz, id long"
    reviews_df = spark.createDataFrame([], schema)
    table_df = spark.createDataFrame(rows, SMALL.row_type)
    suggestions_df = suggest_matches(
        dead_letters_df, table_df, SMALL, reviews_df, HELD_OUT_FROM, scratch
    )
    assert_same_rows(
        suggestions_df.select("msg_offset", "suggested_id"),
        enumerate(r[0] for r in target_rows),
    )


def test_suggestions_do_not_materialize_cross_product(spark, scratch, monkeypatch):
    saved_results, original_save = [], scratch.save

    def spy_save(df, **kwargs):
        saved_results.append(original_save(df, **kwargs))
        return saved_results[-1]

    monkeypatch.setattr(scratch, "save", spy_save)
    # The ID numbers and name are synthetic. With a typo at both ends of the ID number,
    # a dead letter can only find its row through the name that all rows share.
    rows = [(n, f"P{n * 7919**3 % 10**12:012d}", "Ann Lee") for n in range(2000)]
    target_rows = rows[::20]
    deletes = [
        delete(A=f"{id_number[1:-1]}X", B=name) for _, id_number, name in target_rows
    ]
    dead_letters_df = parse_dead_letters(messages(spark, list(map(letter, deletes))))
    schema = "partition_id long, msg_offset long, reviewed_at timestamp_ntz, id long"
    reviews_df = spark.createDataFrame([], schema)
    table_df = spark.createDataFrame(rows, SMALL.row_type)
    suggestions_df = suggest_matches(
        dead_letters_df, table_df, SMALL, reviews_df, HELD_OUT_FROM, scratch
    )
    assert_same_rows(
        suggestions_df.select("msg_offset", "suggested_id"),
        enumerate(r[0] for r in target_rows),
    )
    assert max(saved.count for saved in saved_results) < 10 * (len(rows) + len(deletes))


def test_lax_parsing_only_changes_malformed_or_repaired_rows(spark, lake):
    strict_rows = {row[:3]: row for row in expected.parse_envelopes(lake)}
    rows = collect_rows(message_plans.parse_lax_envelopes(spark, lake.folder))
    status_changes = [
        (strict_rows[row[:3]][3], row[3]) for row in rows if row != strict_rows[row[:3]]
    ]
    assert len(rows) == len(strict_rows)
    assert status_changes and set(status_changes) <= {
        ("malformed", "lax"),
        ("repaired", "lax"),
    }


def test_single_batch_live_repair_matches_repair_after_ingest(spark, lake):
    rows = collect_rows(repairs.ingest_with_live_repair(spark, lake.folder))
    assert_same_rows([row[:-1] for row in rows], expected.ingest_then_repair(lake))
    assert {row[-1] for row in rows} == {"stored", "ingest", "repair"}
