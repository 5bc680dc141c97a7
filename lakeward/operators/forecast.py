"""Forecast a day's hourly message volume from the hourly profile of the preceding days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.sql import literals, timestamp_literal, period_start
from lakeward.operators.frames import with_columns, union_all

# Daily volume at which a topic's own hourly profile and the all-topic profile have equal weight.
SHARED_PROFILE_MESSAGES = 1000
# Relative weight, in the daily level, of days of the forecast day's type (weekday or weekend).
SIMILAR_DAY_WEIGHT = 10


def forecast_volume(
    messages: DataFrame, topics: Sequence[str], day: date, training_days: int
) -> DataFrame:
    """Return ``actual`` and ``predicted`` message counts per topic and ``hour_start`` of ``day``.

    A prediction is the topic's daily level times the hour's share of a day. Shares exclude each
    hour's highest and lowest day, so that one outage and its backlog do not distort the profile.
    """
    if training_days < 3:
        raise ValueError("a forecast needs at least three days to learn from")
    midnight = datetime.combine(day, time())
    first_hour = timestamp_literal(midnight - timedelta(days=training_days))
    num_hours = 24 * (training_days + 1)
    calendar = messages.sparkSession.range(num_hours, numPartitions=1).selectExpr(
        f"explode(array({literals(topics)})) AS topic",
        f"{first_hour} + id * INTERVAL 1 HOUR AS hour_start",
        "0L AS messages",
    )
    arrivals = messages.filter(
        f"topic IN ({literals(topics)}) AND appended_at >= {first_hour}"
        f" AND appended_at < {timestamp_literal(midnight + timedelta(days=1))}"
    ).selectExpr(
        "topic", f"{period_start('appended_at', 3600)} AS hour_start", "1L AS messages"
    )
    hourly_counts = (
        union_all([arrivals, calendar])
        .groupBy("topic", "hour_start")
        .agg(F.expr("sum(messages) AS messages"))
    )
    is_training = f"hour_start < {timestamp_literal(midnight)}"
    is_similar_day = f"(weekday(hour_start) >= 5) = {day.weekday() >= 5}"
    profile = (
        with_columns(
            hourly_counts,
            past=f"IF({is_training}, messages, NULL)",
            weight=f"CASE WHEN {is_training} THEN IF({is_similar_day}, {SIMILAR_DAY_WEIGHT}, 1) END",
        )
        .groupBy("topic", F.expr("hour(hour_start) AS hour"))
        .agg(
            F.expr("max(hour_start) AS hour_start"),
            F.expr("max_by(messages, hour_start) AS actual"),
            F.expr(
                "(sum(past) - min(past) - max(past)) / (count(past) - 2) AS typical"
            ),
            F.expr("sum(past * weight) / sum(weight) AS usual"),
        )
    )
    profile = with_columns(
        profile, shared=_deterministic_sum("typical", "hour", "topic")
    )
    global_share = f"nvl(try_divide(shared, {_deterministic_sum('shared', 'topic', 'hour')}), 1D / 24)"
    hourly_share = f"""(typical + {SHARED_PROFILE_MESSAGES} * {global_share})
        / ({_deterministic_sum("typical", "topic", "hour")} + {SHARED_PROFILE_MESSAGES})"""
    daily_level = _deterministic_sum("usual", "topic", "hour")
    return profile.selectExpr(
        "topic", "hour_start", "actual", f"{daily_level} * {hourly_share} AS predicted"
    )


def _deterministic_sum(value: str, partition_by: str, order_by: str) -> str:
    """Build a window sum in a fixed order so that floating-point results are reproducible."""
    return f"""sum({value}) OVER (PARTITION BY {partition_by} ORDER BY {order_by}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
