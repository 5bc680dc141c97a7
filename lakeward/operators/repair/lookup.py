"""Find the table rows that match incomplete changes.

A dead letter's old image has only a few columns, usually not the key, and the set varies between
messages. Joining on whichever columns are non-null would need a nested loop join, and one join per
column set would scan the table once per set. Instead, each request uses its most selective value
as a join key (its ``anchor``). A single equi-join on anchors finds the column sets on which each
row might match. A probe key is then built per row and set; equal probe keys mean an exact match.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType

from lakeward.folders import ScratchSpace
from lakeward.functions import decoding, documents
from lakeward.functions.sql import (
    any_of,
    field,
    fields,
    first_matching_label,
    identifier,
    literal,
    literals,
    names_where,
    named_struct,
)
from lakeward.operators import envelopes
from lakeward.operators.changelog import INCOMPLETE
from lakeward.operators.envelopes import (
    AFTER_IMAGE,
    BEFORE_IMAGE,
    DELETE_IMAGE,
    DEAD_LETTER_SCHEMA,
    MESSAGE_ID_COLUMNS,
    REASON_MEMBER,
    TABLE_MEMBER,
)
from lakeward.operators.frames import with_columns, repartition_if_small, expand_struct
from lakeward.operators.merge import key_columns, pack_rows
from lakeward.operators.skew import (
    get_broadcast_row_limit,
    salted_join,
    coalesce_if_small,
)
from lakeward.spec import TableSpec

UNKNOWN_TABLE = "unknownTable"
BAD_IMAGE = "badImage"
EMPTY_IMAGE = "emptyImage"
NO_MATCH = "noMatch"
UNIQUE = "unique"
AMBIGUOUS = "ambiguous"

# Limit for predicate pushdown: more lookups than this would hit most row groups anyway.
MAX_PUSHED_LOOKUPS = 100


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse dead letters without salvaging malformed payloads, and flag the ``repairable`` ones.

    Adds ``status``, ``op``, ``target_table``, ``old_member``, ``old_image``, ``new_image`` and the
    arrival ``position``.
    """
    op = envelopes.member("OP")
    reason = envelopes.member(REASON_MEMBER)
    old_images = {name: envelopes.image(name) for name in (BEFORE_IMAGE, DELETE_IMAGE)}
    return with_columns(
        envelopes.parse_envelopes(
            messages.filter("payload IS NOT NULL"), 0, keep=DEAD_LETTER_SCHEMA
        ),
        op=op,
        repairable=f"nvl({reason} = '{INCOMPLETE}' AND {op} IN ('U', 'D'), false)",
        target_table=envelopes.member(TABLE_MEMBER),
        old_member=first_matching_label(
            (name, f"{image} IS NOT NULL") for name, image in old_images.items()
        ),
        old_image=f"coalesce({', '.join(old_images.values())})",
        new_image=envelopes.image(AFTER_IMAGE),
        position=envelopes.ARRIVAL_ORDER,
    ).drop("envelope", "text", "passes")


def build_repair_requests(
    letters: DataFrame, spec: TableSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Build typed requests from the repairable dead letters that target one table.

    ``wanted`` is the old image and ``patch`` is an update's new image. ``defect`` is the reason a
    request cannot be looked up, or null if it is valid. ``carry`` lists extra passthrough columns.
    """
    table_letters = letters.filter(
        f"repairable AND target_table = {literal(spec.name)}"
    )
    new_image_tree = documents.get_path(
        documents.parsed("payload", "mark"), AFTER_IMAGE
    )
    patch_expr = (
        f"IF(op = 'U', {decoding.decode_row(spec, 'new_image', new_image_tree)}, NULL)"
    )
    decoded = expand_struct(
        table_letters,
        named_struct({"wanted": _typed_old_image_expr(spec), "patch": patch_expr}),
    )
    error_expr = first_matching_label(
        [(BAD_IMAGE, "op = 'U' AND patch IS NULL")], otherwise=_image_error_expr(spec)
    )
    output_cols = [
        *MESSAGE_ID_COLUMNS,
        *carry,
        "target_table",
        "position",
        "op",
        "wanted",
        "patch",
    ]
    return decoded.selectExpr(*output_cols, f"{error_expr} AS defect")


def scan_matching(
    table: DataFrame, spec: TableSpec, image: Mapping[str, Any] | str
) -> DataFrame:
    """Return the rows that match every non-null field of an image, using predicate pushdown."""
    image_json = image if isinstance(image, str) else json.dumps(image)
    payload = literal(f'{{"{BEFORE_IMAGE}":{image_json}}}')
    message = table.sparkSession.sql(f"SELECT {payload} AS payload")
    parsed = with_columns(
        envelopes.parse_envelopes(message, 0), old_image=envelopes.image(BEFORE_IMAGE)
    )
    text_exprs = ", ".join(
        comparable_text(spec, "wanted", column) for column in spec.comparable
    )
    decoded = expand_struct(
        parsed, named_struct({"wanted": _typed_old_image_expr(spec)})
    )
    error, values = decoded.selectExpr(
        f"{_image_error_expr(spec)} AS defect", f"array({text_exprs})"
    ).first()
    if error == EMPTY_IMAGE:
        raise ValueError("the image has nothing to compare")
    if error:
        raise ValueError("the image has an unknown column or an unreadable value")
    for column, value in zip(spec.comparable, values):
        if value is not None:
            table = table.filter(
                f"{identifier(column)} = {_typed_literal(spec, column, value)}"
            )
    return table


def _typed_literal(spec: TableSpec, column: str, text: str) -> str:
    """Convert a value serialized by ``comparable_text`` back to a typed SQL literal."""
    data_type = spec.schema[column].dataType.simpleString()
    return (
        f"unhex('{text}')"
        if data_type == "binary"
        else f"CAST({literal(text)} AS {data_type})"
    )


def matched_on(spec: TableSpec) -> str:
    """Build an expression for the comma-separated names of a request's lookup columns."""
    return names_where(
        {c: f"{field('wanted', c)} IS NOT NULL" for c in spec.comparable}
    )


def comparable_text(spec: TableSpec, row: str, column: str) -> str:
    """Build a value's canonical string expression. Adding zero normalizes ``-0.0`` to ``0.0``."""
    value = field(row, column)
    match spec.schema[column].dataType:
        case BinaryType():
            return f"hex({value})"
        case FloatType() | DoubleType():
            return f"CAST(double({value}) + 0D AS STRING)"
    return f"CAST({value} AS STRING)"


def cell(row: str, column: str) -> str:
    """Hash a column's name and value in SQL; nulls stay null. Collisions only add comparisons."""
    value = field(row, column)
    return f"IF({value} IS NULL, NULL, xxhash64({literal(column)}, {value}))"


def cells(row: str, columns: Sequence[str]) -> str:
    return f"array({', '.join(cell(row, column) for column in columns)})"


def probe_key_expr(
    spec: TableSpec, row: str, columns: Sequence[str], shape: str | None = None
) -> str:
    """Build a string join key that two rows share if and only if they are equal on ``columns``.

    ``shape``, a boolean mask over the comparable columns, restricts these further. Each value is
    suffixed with its length and column index to keep the encoding unambiguous. Nulls are encoded
    as a sentinel that no request uses.
    """
    parts = []
    for index, column in enumerate(spec.comparable):
        if column in columns:
            text = comparable_text(spec, row, column)
            part = f"nvl(concat({text}, '#', octet_length({text}), '@{index};'), '?;')"
            parts.append(f"IF({shape}[{index}], {part}, '')" if shape else part)
    return f"concat({', '.join(parts)})"


class Lookup:
    """A batch of requests from ``build_repair_requests``, prepared for matching against rows.

    Attributes:
        requests: The requests, each with a unique ``letter`` ID and, if valid, its
            ``probe`` and ``anchor`` join keys.
        size: The number of requests.
        is_few: Whether there are few enough requests to push down as a scan filter.
        columns: The columns compared by any request, most selective first.
        moves: Whether any patch may change its row's key.
        key_written_together: The first key column, plus the key columns that patches write if
            and only if they write the first.
    """

    def __init__(self, requests: DataFrame, spec: TableSpec, scratch: ScratchSpace):
        comparable_cols = spec.comparable
        flags = ", ".join(
            f"{field('wanted', column)} IS NOT NULL" for column in comparable_cols
        )
        prepared = with_columns(
            with_columns(
                requests,
                letter="monotonically_increasing_id()",
                shape=f"array({flags})",
            ),
            probe=f"IF(defect IS NULL, {probe_key_expr(spec, 'wanted', comparable_cols, 'shape')}, NULL)",
            wanted_cells=cells("wanted", comparable_cols),
        )
        selectivity_aggs = ", ".join(
            _selectivity_expr(f"wanted_cells[{index}]")
            for index in range(len(comparable_cols))
        )
        old_key = fields("wanted", spec.key)
        new_key = fields("patch", spec.key)
        key_changed = any_of(
            f"{new} IS NOT NULL AND NOT {new} <=> {old}"
            for old, new in zip(old_key, new_key)
        )
        written_separately = ", ".join(
            f"bool_or(({new} IS NULL) != ({new_key[0]} IS NULL))" for new in new_key
        )
        materialized = scratch.save(
            prepared,
            variety=f"array({selectivity_aggs})",
            moves=f"bool_or({key_changed})",
            apart=f"array({written_separately})",
        )
        selectivity = dict(zip(comparable_cols, materialized.figures["variety"]))
        lookup_cols = [
            column for column in comparable_cols if selectivity[column]
        ] or list(spec.key)

        self.spec = spec
        self.size = materialized.count
        self.is_few = materialized.count <= MAX_PUSHED_LOOKUPS
        self.moves = bool(materialized.figures["moves"])
        self.key_written_together = [
            column
            for column, is_separate in zip(spec.key, materialized.figures["apart"])
            if not is_separate
        ]
        self.columns = sorted(
            lookup_cols,
            key=lambda column: ((column,) != spec.key, -selectivity[column]),
        )
        ranked_hashes = ", ".join(
            f"wanted_cells[{comparable_cols.index(column)}]" for column in self.columns
        )
        self.requests = with_columns(
            coalesce_if_small(materialized), anchor=f"coalesce({ranked_hashes})"
        )
        broadcast_limit = get_broadcast_row_limit(requests)
        probes = materialized.rows.select("probe").distinct()
        self._broadcast = (
            self.size <= broadcast_limit or probes.count() <= broadcast_limit
        )

    def probes_of(
        self, rows: DataFrame, request_subset: DataFrame | None = None
    ) -> DataFrame:
        """Replace each row from ``pack_rows`` with its ``cells``, once per candidate ``probe`` key.

        There are no false negatives, but a probe key may match no request. ``request_subset``
        restricts the search to the given requests.
        """
        keys = key_columns(self.spec)
        requests = (self.requests if request_subset is None else request_subset).filter(
            "defect IS NULL"
        )
        anchors = requests.select("anchor", "shape").distinct()
        rows = (
            rows.filter(self._holds_an_anchor(requests))
            if self.is_few
            else repartition_if_small(rows, *keys)
        )
        projected_row = named_struct(
            {column: field("row", column) for column in self.columns}
        )
        rows = with_columns(rows, row=projected_row, cells=cells("row", self.columns))
        anchor_expr = "explode(cells) AS anchor"
        probe_expr = probe_key_expr(self.spec, "row", self.columns, "shape")
        if self._broadcast:
            candidates = rows.selectExpr("*", anchor_expr).join(
                F.broadcast(anchors), "anchor"
            )
            probe_hashes = F.broadcast(
                requests.selectExpr("xxhash64(probe) AS asked").distinct()
            )
            join_condition = F.expr("xxhash64(probe) = asked")
            probed = expand_struct(
                candidates, named_struct({"probe": probe_expr})
            ).join(probe_hashes, join_condition, "left_semi")
        else:
            row_anchors = rows.selectExpr(*keys, anchor_expr).filter(
                "anchor IS NOT NULL"
            )
            candidates = rows.join(
                salted_join(row_anchors, anchors, ["anchor"], keys), keys
            )
            probed = with_columns(candidates, probe=probe_expr)
        return probed.drop("row", "shape", "anchor")

    def _holds_an_anchor(self, requests: DataFrame) -> str:
        """Build a pushdown predicate on anchor values to prune partitions and row groups."""
        text_exprs = ", ".join(
            comparable_text(self.spec, "wanted", c) for c in self.columns
        )
        anchor_values = defaultdict(set)
        for (values,) in requests.selectExpr(f"array({text_exprs})").collect():
            column, text = next(
                pair for pair in zip(self.columns, values) if pair[1] is not None
            )
            anchor_values[column].add(_typed_literal(self.spec, column, text))
            if text == "0.0":
                anchor_values[column].add(_typed_literal(self.spec, column, "-0.0"))
        return any_of(
            f"{field('row', c)} IN ({', '.join(sorted(v))})"
            for c, v in anchor_values.items()
        )

    def count_rows(self, rows: DataFrame) -> DataFrame:
        """Return each probe key's ``match_count`` and, if that is 1, the row's ``key_columns``.

        Aggregating before joining with the requests prevents fan-out from low-selectivity images.
        """
        key_aggs = (F.max(key).alias(key) for key in key_columns(self.spec))
        by_probe = self.probes_of(rows).groupBy("probe")
        return by_probe.agg(F.expr("count(1) AS match_count"), *key_aggs)

    def matches(self, table: DataFrame) -> DataFrame:
        """Return the requests with their ``status`` and ``match_count`` against the given table."""
        counts = self.count_rows(pack_rows(table, self.spec))
        joined = salted_join(
            self.requests, counts, ["probe"], ["letter"], "left", self.size
        )
        match_status = first_matching_label(
            [(NO_MATCH, "match_count IS NULL"), (UNIQUE, "match_count = 1")],
            literal(AMBIGUOUS),
        )
        return with_columns(
            joined,
            status=f"coalesce(defect, {match_status})",
            match_count="IF(defect IS NULL, nvl(match_count, 0), NULL)",
        )


def _selectivity_expr(value: str) -> str:
    """Build an aggregate for the distinct ratio of lookup values, discounted for small samples."""
    return f"hll_sketch_estimate(hll_sketch_agg({value})) / (count({value}) + 10)"


def _typed_old_image_expr(spec: TableSpec) -> str:
    return decoding.decode_row(spec.only_comparable(), "old_image")


def _image_error_expr(spec: TableSpec) -> str:
    known_fields = f"array({literals(spec.members.values())})"
    has_unknown_fields = f"array_size(array_except({decoding.member_names('old_image')}, {known_fields})) > 0"
    decode_failed = "old_image IS NOT NULL AND wanted IS NULL"
    return first_matching_label(
        [
            (BAD_IMAGE, any_of([has_unknown_fields, decode_failed])),
            (EMPTY_IMAGE, f"{matched_on(spec)} IS NULL"),
        ]
    )
