"""Convert snapshot dump lines to inserts and validate them with the change feed's insert rules."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeward.functions import decoding
from lakeward.functions.cipher import Rekey
from lakeward.functions.sql import (
    PADDING,
    first_matching_label,
    from_micros,
    let,
    literal,
    named_struct,
    trim_padding,
)
from lakeward.operators import changelog
from lakeward.operators.changelog import ACCEPTED, IS_REJECTED
from lakeward.operators.envelopes import INSERT_IMAGE, REASON_MEMBER
from lakeward.operators.frames import with_columns, repartition_if_small, expand_struct
from lakeward.operators.merge import (
    differing_columns,
    key_columns,
    aliased_key_columns,
    pack_rows,
)
from lakeward.spec import TableSpec

LINE_ID = ("dump_id", "file_no", "line_no")
DUMP_ORDER = f"array({', '.join(LINE_ID)})"
SHORT_LINE = "shortLine"
LEDGER_METRICS = {
    "line_count": "count(1)",
    "short_lines": f"count_if(verdict = '{SHORT_LINE}')",
    "rejected_lines": f"count_if(verdict NOT IN ('{SHORT_LINE}', '{ACCEPTED}'))",
    "loaded_lines": f"count_if(verdict = '{ACCEPTED}')",
}


def normalize_field_names(field_list: str, members: Collection[str] = ()) -> list[str]:
    """Match field names to ``members`` case-insensitively, uppercasing any unmatched names."""
    canonical_names = {member.upper(): member for member in members}
    names = (name.strip(PADDING).upper() for name in field_list.split(","))
    return [canonical_names.get(name, name) for name in names]


def lines_to_images(
    lines: DataFrame, field_lists: Mapping[int, str], members: Collection[str] = ()
) -> DataFrame:
    """Parse each line into an ``image`` map, or null if it has fewer values than its field list.

    Quoting and headers are not supported. Extra values are dropped and empty strings are
    preserved. If a field name is duplicated, its last value is used.
    """

    def image_expr(dump_id: int) -> str:
        names = normalize_field_names(field_lists[dump_id], members)
        index_by_name = {name: index for index, name in enumerate(names)}
        entries = (
            f"{literal(name)}, {trim_padding(f'pieces[{i}]')}"
            for name, i in index_by_name.items()
        )
        condition = f"dump_id = {dump_id:d} AND size(pieces) >= {len(names)}"
        return f"IF({condition}, map({', '.join(entries)}), NULL)"

    image_exprs = ", ".join(
        [*map(image_expr, field_lists), "CAST(NULL AS MAP<STRING, STRING>)"]
    )
    split_lines = with_columns(
        repartition_if_small(lines, *LINE_ID), pieces="split(line_text, ',', -1)"
    )
    return expand_struct(
        split_lines, named_struct({"image": f"coalesce({image_exprs})"})
    ).drop("pieces")


def insert_message_expr(**extra_members: str) -> str:
    """Build the SQL expression for a JSON insert message, which is null if ``image`` is null."""
    envelope = named_struct({"OP": "'I'", INSERT_IMAGE: "image", **extra_members})
    return f"IF(image IS NULL, NULL, to_json({envelope}))"


def validate_lines(
    lines: DataFrame,
    field_lists: Mapping[int, str],
    spec: TableSpec,
    rekey: Rekey = Rekey(),
) -> DataFrame:
    """Validate lines and return a changelog with ``image``, ``row``, ``position`` and ``verdict``."""
    images = lines_to_images(lines, field_lists, spec.members.values())
    if rekey.members:
        rekeyed_image = (
            f"map_filter({rekey.image('image')}, (_name, _text) -> _text IS NOT NULL)"
        )
        images = with_columns(images, image=rekeyed_image)
    verdict = changelog.verdict(spec, "'+I'", "image", "_row")
    validated = {
        "row": "_row",
        "verdict": first_matching_label([(SHORT_LINE, "image IS NULL")], verdict),
    }
    validated = expand_struct(
        images, let("_row", decoding.decode_row(spec, "image"), named_struct(validated))
    )
    return with_columns(validated, row_kind="'+I'", position=DUMP_ORDER)


def forwarded_inserts(validated: DataFrame, topic: str) -> DataFrame:
    """Return an insert message for every line with enough values, regardless of its verdict."""
    return _lines_to_messages(
        validated.filter("image IS NOT NULL"),
        topic,
        f"{insert_message_expr()} AS payload",
    )


def rejected_lines(validated: DataFrame, topic: str) -> DataFrame:
    """Return dead letters holding the insert and its rejection reason, or a short line's raw text."""
    payload_expr = f"coalesce({insert_message_expr(**{REASON_MEMBER: 'verdict'})}, line_text) AS payload"
    return _lines_to_messages(
        validated.filter(IS_REJECTED), topic, "verdict AS error_info", payload_expr
    )


def _lines_to_messages(lines: DataFrame, topic: str, *extra_exprs: str) -> DataFrame:
    """Map dump lines to message columns so that arrival order matches dump order.

    The file number becomes the partition and the line number becomes the offset. The timestamp is
    synthetic (``dump_id`` microseconds after the epoch), so dumps also sort before any real change.
    """
    return lines.selectExpr(
        f"{literal(topic)} AS topic",
        "file_no AS partition_id",
        "line_no AS msg_offset",
        f"{from_micros('dump_id')} AS appended_at",
        "dump_id",
        *extra_exprs,
    )


def file_ledger(validated: DataFrame) -> DataFrame:
    """Count the total, short, otherwise rejected and loaded lines in each file."""
    aggregations = (F.expr(sql).alias(name) for name, sql in LEDGER_METRICS.items())
    return validated.groupBy("dump_id", "file_no").agg(*aggregations)


def reconcile(source: DataFrame, lake: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys whose rows are missing or differ between a loaded dump and the lake table.

    Dumps strip padding and write nulls as empty strings, so the comparison ignores both.
    """
    normalizers = {
        column.name: lambda expr: f"nvl({trim_padding(expr)}, '')"
        for column in spec.schema
        if column.dataType == StringType()
    }
    source_rows = pack_rows(source, spec, "source")
    lake_rows = pack_rows(lake, spec, "lake")
    joined = source_rows.join(lake_rows, key_columns(spec), "full")
    unmatched_cases = [
        ("only_in_source", "lake IS NULL"),
        ("only_in_lake", "source IS NULL"),
    ]
    diff_expr = differing_columns(spec, "source", "lake", normalizers)
    return (
        with_columns(
            joined, finding=first_matching_label(unmatched_cases, "'different'")
        )
        .selectExpr(
            *aliased_key_columns(spec),
            "finding",
            f"IF(finding = 'different', {diff_expr}, NULL) AS differing_columns",
        )
        .filter("finding != 'different' OR differing_columns IS NOT NULL")
    )
