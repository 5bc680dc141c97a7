"""Sizing estimates from mergeable sketches, whose shuffle size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.sql import identifier, literal, to_micros
from lakeward.operators.envelopes import HEADER_SCHEMA, SOURCE_TIME, parse_envelopes
from lakeward.operators.frames import with_columns, union_all

# 2**14 registers give distinct counts a standard error below 1 percent.
REGISTER_BITS = 14
# The percentile rank error is at most 1/10000 of the row count.
PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in a key's count is below 0.04 percent of all messages.
HOT_KEY_COUNTERS = 10_000


def estimate_changed_keys(messages: DataFrame) -> DataFrame:
    """Estimate distinct routing keys per topic and day, merging the sketches for ``all`` days."""
    daily_sketches = (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("topic", F.expr("date(appended_at) AS day"))
        .agg(
            F.expr("count(1) AS messages"),
            F.expr(f"hll_sketch_agg(xxhash64(msg_key), {REGISTER_BITS}) AS sketch"),
        )
    )
    return (
        with_columns(daily_sketches, period="explode(array(string(day), 'all'))")
        .groupBy("topic", "period")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_keys"),
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all routing keys with at least ``min_share`` of their topic, and none below half that."""
    threshold = 0.75 * min_share
    num_counters = max(HOT_KEY_COUNTERS, int(100 / min_share))
    return (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("topic")
        .agg(
            F.expr(
                f"approx_top_k(msg_key, {int(2 / min_share)}, {num_counters}) AS top"
            ),
            F.expr("count(1) AS topic_messages"),
        )
        .selectExpr("topic", "inline(top) AS (msg_key, est_messages)", "topic_messages")
        .filter(f"est_messages >= {threshold} * topic_messages")
    )


def estimate_lag_percentiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the lag from source commit to arrival (ms), per topic and day."""
    lag_ms = f"bigint(floor(({to_micros('appended_at')} - {to_micros(SOURCE_TIME)}) / 1000BD))"
    quantiles = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    return (
        with_columns(parse_envelopes(messages, keep=HEADER_SCHEMA), lag_ms=lag_ms)
        .filter("lag_ms IS NOT NULL")
        .groupBy("topic", F.expr("date(appended_at) AS feed_day"))
        .agg(
            F.expr("count(1) AS messages"),
            F.expr(
                f"percentile_approx(lag_ms, {quantiles}, {PERCENTILE_ACCURACY}) AS lags"
            ),
            F.expr("max(lag_ms) AS max_ms"),
        )
        .selectExpr(
            "topic",
            "feed_day",
            "messages",
            *(
                f"lags[{index}] AS p{percentile}_ms"
                for index, percentile in enumerate(percentiles)
            ),
            "max_ms",
        )
    )


def estimate_lookup_selectivity(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null rows and estimate distinct values for each column and column pair.

    Each value is hashed once and pairs combine the hashes. An all-null row, which affects no
    count, ensures that every column set appears even if the table is empty.
    """
    hashes = table.selectExpr(
        *(
            f"IF({c} IS NULL, NULL, xxhash64({c})) AS {c}"
            for c in map(identifier, columns)
        )
    )
    stack_args = []
    for names in [*combinations(columns, 1), *combinations(columns, 2)]:
        values = [identifier(name) for name in names]
        all_non_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
        stack_args += [
            literal(",".join(names)),
            f"IF({all_non_null}, xxhash64({', '.join(values)}), NULL)",
        ]
    stack_expr = (
        f"stack({len(stack_args) // 2}, {', '.join(stack_args)}) AS (column_set, value)"
    )
    null_columns = (f"bigint(NULL) AS {identifier(column)}" for column in columns)
    null_row = table.sparkSession.sql(f"SELECT {', '.join(null_columns)}")
    estimate = f"hll_sketch_estimate(hll_sketch_agg(value, {REGISTER_BITS}))"
    return (
        union_all([hashes, null_row])
        .selectExpr(stack_expr)
        .groupBy("column_set")
        .agg(
            F.expr("count(value) AS filled_rows"),
            F.expr(f"least({estimate}, count(value)) AS distinct_values"),
        )
    )
