"""Audit reports on feed contents and processing outcomes. Each uses one pass and one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import decoding
from lakeward.functions.cipher import BLOCK_BYTES, FieldCipher, from_base64
from lakeward.functions.sql import (
    first_matching_label,
    identifier,
    let,
    literal,
    literals,
    named_struct,
)
from lakeward.operators import changelog
from lakeward.operators.changelog import ACCEPTED, SKIPPED, Feed, case_by_topic
from lakeward.operators.frames import with_columns, union_all


def schema_drift(parsed: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report the fields observed in CDC row images and whether each maps to a table column."""
    images = changelog.expand_changelog(changelog.filter_by_feeds(parsed, feeds))
    is_column = case_by_topic(
        feeds,
        lambda _, feed: f"member_name IN ({literals(feed.spec.members.values())})",
    )
    return (
        images.selectExpr(
            "topic", "appended_at", "explode(image) AS (member_name, member_text)"
        )
        .filter("member_text IS NOT NULL")
        .groupBy("topic", "member_name")
        .agg(
            F.expr("count(1) AS images"),
            F.expr("min(appended_at) AS first_seen"),
            F.expr("max(appended_at) AS last_seen"),
        )
        .selectExpr(
            "topic",
            "member_name",
            f"{is_column} AS is_column",
            "images",
            "first_seen",
            "last_seen",
        )
    )


def decode_error_profile(parsed: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count the values received and the decode failures for each column of every table."""

    def build_decode_checks(_: int, feed: Feed) -> str:
        checks = []
        for column, source_field in feed.spec.members.items():
            raw_text = decoding.member_text("_side.image", source_field)
            decoded = decoding.decode_column(feed.spec, column, "_text", "_side.tree")
            failed = let(
                "_text", raw_text, f"IF(_text IS NULL, NULL, {decoded} IS NULL)"
            )
            checks.append(
                named_struct({"column_name": literal(column), "failed": failed})
            )
        return named_struct({"cells": f"array({', '.join(checks)})"})

    messages = changelog.filter_by_feeds(parsed, feeds)
    change_sides = changelog.with_change_sides(
        messages, case_by_topic(feeds, build_decode_checks), feeds
    )
    check_results = changelog.explode_images(change_sides).selectExpr(
        "topic", "appended_at", "inline(cells)"
    )
    topic_column_pairs = ", ".join(
        f"({literals([feed.topic, column])})"
        for feed in feeds
        for column in feed.spec.columns
    )
    all_columns = parsed.sparkSession.sql(
        f"VALUES {topic_column_pairs} AS known(topic, column_name)"
    )
    return (
        union_all([check_results, all_columns])
        .groupBy("topic", "column_name")
        .agg(
            F.expr("count(failed) AS values_seen"),
            F.expr("count_if(failed) AS failures"),
            F.expr("min(IF(failed, appended_at, NULL)) AS first_failure"),
        )
    )


def count_daily_outcomes(parsed: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count messages by topic, day and outcome, with exactly one outcome per message.

    If both images of an update are rejected, the after image's rejection reason is used.
    """
    outcome = f"""coalesce(nullif(new.verdict, '{ACCEPTED}'), old.verdict, new.verdict, '{SKIPPED}')"""
    is_applied = f"IF(op = 'D', old.verdict, new.verdict) = '{ACCEPTED}'"
    return (
        with_columns(
            changelog.validate_messages(parsed, feeds),
            feed_day="date(appended_at)",
            fate=outcome,
        )
        .groupBy("topic", "feed_day", "fate")
        .agg(
            F.expr("count(1) AS messages"),
            F.expr("count_if(status = 'repaired') AS salvaged"),
            F.expr(f"count_if({is_applied}) AS applied"),
        )
    )


def count_values_by_cipher(
    df: DataFrame, field_exprs: Mapping[str, str], ciphers: Mapping[str, FieldCipher]
) -> DataFrame:
    """Count the values of each field expression, grouped by the cipher that decrypts them."""
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in field_exprs.items()
    )
    values = df.selectExpr(
        f"stack({len(field_exprs)}, {stack_args}) AS (field_name, value)"
    )
    state_conditions = [
        ("missing", "value IS NULL"),
        ("empty", "value = ''"),
        *(
            (name, f"{cipher.decrypted('value')} IS NOT NULL")
            for name, cipher in ciphers.items()
        ),
        ("other_key", f"length({from_base64('value')}) % {BLOCK_BYTES} = 0"),
    ]
    return (
        with_columns(
            values, state=first_matching_label(state_conditions, "'not_cipher'")
        )
        .groupBy("field_name", "state")
        .agg(F.expr("count(1) AS value_count"))
    )


def count_orphans(
    children: Mapping[str, DataFrame], parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Count rows whose ``foreign_key`` references a missing parent, per child table and key.

    ``parents`` lists every parent that ever existed, with a ``deleted`` flag. Child rows are
    aggregated before the join to avoid skew from parents with many children.
    """
    quoted_key = identifier(foreign_key)
    references = union_all(
        df.selectExpr(f"{literal(table)} AS table_name", quoted_key)
        for table, df in children.items()
    )
    return (
        references.filter(f"{quoted_key} IS NOT NULL")
        .groupBy("table_name", quoted_key)
        .agg(F.expr("count(1) AS orphans"))
        .join(parents, foreign_key, "left")
        .filter("deleted IS NOT FALSE")
        .selectExpr(
            "table_name",
            quoted_key,
            "orphans",
            "IF(deleted, 'deleted', 'never_seen') AS cause",
        )
    )
