"""Convert rejected changes into messages for a dead-letter log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import literal
from lakeward.operators import envelopes
from lakeward.operators.changelog import (
    INCOMPLETE,
    MALFORMED,
    IS_REJECTED,
    Feed,
    case_by_topic,
)
from lakeward.operators.envelopes import MESSAGE_ID_COLUMNS, REASON_MEMBER, TABLE_MEMBER
from lakeward.operators.frames import with_columns, top_per_key


def with_dead_letters(changelog: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``target_table`` and the dead-letter payload ``letter`` to rejected changelog rows.

    A dead letter is the full rekeyed envelope plus the rejection reason. Null members are kept, as
    they often caused the rejection. Only incomplete changes can be repaired, so only they get a
    target table. A payload without an envelope is passed through unchanged.
    """
    table_name = case_by_topic(feeds, lambda _, feed: literal(feed.spec.name))
    envelope_json = envelopes.envelope_to_json(
        case_by_topic(feeds, lambda _, feed: envelopes.members(feed.rekey)),
        put={
            REASON_MEMBER: "verdict",
            TABLE_MEMBER: f"coalesce(target_table, {envelopes.member(TABLE_MEMBER)})",
        },
        keep_nulls=True,
    )
    return with_columns(
        with_columns(
            changelog, target_table=f"IF(verdict = '{INCOMPLETE}', {table_name}, NULL)"
        ),
        letter=f"""CASE WHEN verdict = '{MALFORMED}' THEN payload
            WHEN {IS_REJECTED} THEN {envelope_json} END""",
    )


def dead_letters(changelog: DataFrame) -> DataFrame:
    """Return the rejects from ``with_dead_letters`` as messages with their source positions."""
    return changelog.filter(IS_REJECTED).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "appended_at",
        "image_no",
        "verdict AS error_info",
        "target_table",
        "op",
        "letter AS payload",
    )


def sample_rejects(
    changelog: DataFrame, sample_size: int, scratch: ScratchSpace, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rejects per topic and reason, with the exact ``group_size``.

    Rejects are ranked by a hash of their position, so the sample is unbiased and deterministic.
    """
    group_keys = ["topic", "error_info"]
    id_columns = [*MESSAGE_ID_COLUMNS, "image_no"]
    rejects = changelog.filter(IS_REJECTED)
    rejects = scratch.save(
        rejects.selectExpr(*id_columns, "verdict AS error_info", "payload")
    ).rows
    id_sql = ", ".join(id_columns)
    sampled = top_per_key(
        rejects,
        group_keys,
        f"struct(xxhash64({seed}, {id_sql}), {id_sql})",
        sample_size,
    )
    group_sizes = rejects.groupBy(*group_keys).agg(F.expr("count(1) AS group_size"))
    return sampled.join(group_sizes, group_keys).select(
        *id_columns, "error_info", "group_size", "payload"
    )
