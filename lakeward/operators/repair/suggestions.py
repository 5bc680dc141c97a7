"""Suggest the intended row for dead letters whose mistyped or stale row image has no match.

Candidates come from blocking lookups that ignore case, whitespace and punctuation. A lookup uses
the whole image, all but one column, or a single column, and may match one value approximately.
Strings match approximately if they agree outside one of a few masked gaps, which covers a
substituted, missing, extra or transposed character. Dates and amounts match approximately if they
fall in adjacent buckets.

Every row returned by a lookup is a candidate, so the cost of a common value grows with the number
of dead letters that reference it times the number of rows that contain it. These pairs are
distributed across tasks and aggregated locally, without being shuffled or written. A candidate's
odds are divided by the size of its smallest block or, if lower, by the number of candidates that
agree at least as well on every column: one common value cannot identify a row, but a combination
of two can.

Each candidate is compared with the image column by column. Match weights for equal, near and
different values in each column are learned from operators' past reviews (Fellegi and Sunter,
"A Theory for Record Linkage", 1969). The odds are then normalized into probabilities over a dead
letter's candidates and the possibility that none of them is correct.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeward.folders import MaterializedTable, ScratchSpace
from lakeward.functions.sql import (
    field,
    fields,
    identifier,
    timestamp_literal,
    named_struct,
)
from lakeward.operators.frames import cores, with_columns, top_per_key, expand_struct
from lakeward.operators.merge import key_columns, pack_rows
from lakeward.operators.repair.lookup import NO_MATCH, Lookup, build_repair_requests
from lakeward.operators.skew import (
    SLICES_PER_CORE,
    broadcast_or_salted_join,
    salted_join,
    slice_rows,
)
from lakeward.spec import TableSpec

LETTER_ID = ["partition_id", "msg_offset"]
EQUAL, NEAR, DIFFERENT = AGREEMENTS = range(3)
MISSING = -1

# Prior probabilities of equal, near and different values among matches (True) and non-matches
# (False). The prior carries as much weight as PRIOR_WEIGHT review decisions.
PRIOR_PROBABILITIES = {True: (0.65, 0.3, 0.05), False: (0.3, 0.02, 0.68)}
PRIOR_WEIGHT = 10

# Strings are split into GAPS + 1 segments, and each gap masks two adjacent segments.
GAPS = 5
# Amounts within this relative tolerance are a near match.
TOLERANCE = 0.05
# Strings within this edit distance are a near match.
MAX_EDIT_DISTANCE = 2
# Length of the prefix used to compute a string's signature. Does not affect results.
SIGNATURE_CHARS = 32
_LETTER_WINDOW = f"PARTITION BY {', '.join(LETTER_ID)}"
_PROBE_HASH_EXPR = "xxhash64(transform(places, _place -> forms[_place]))"


def suggest_matches(
    dead_letters: DataFrame,
    table: DataFrame,
    spec: TableSpec,
    reviews: DataFrame,
    held_out_from: datetime,
    scratch: ScratchSpace,
    min_score: float = 0.5,
) -> DataFrame:
    """Return one row per unmatched dead letter, with the suggested key and ``score``, or nulls.

    ``reviews`` contains ``partition_id``, ``msg_offset``, ``reviewed_at`` and the key chosen by
    the reviewer (null for no match). Dead letters appended at or after ``held_out_from`` are
    marked ``held_out`` and excluded from training.
    """
    keys = key_columns(spec)
    requests = build_repair_requests(dead_letters, spec, carry=["appended_at"])
    unmatched = scratch.save(
        Lookup(requests, spec, scratch)
        .matches(table)
        .filter(f"status = '{NO_MATCH}'")
        .selectExpr(
            *LETTER_ID,
            f"appended_at >= {timestamp_literal(held_out_from)} AS held_out",
            "wanted",
        )
    ).rows
    blocking = _BlockingScheme(spec, unmatched)
    rows = pack_rows(table, spec)
    request_blocks, row_blocks = _assign_blocks(
        unmatched, rows, blocking, keys, scratch
    )
    ranks = row_blocks.rows.select("rank", *keys)
    images = _with_labels(
        unmatched.join(request_blocks.rows, LETTER_ID), reviews, ranks, spec
    )
    candidates = rows.join(row_blocks.rows.hint("merge"), keys)
    pairs = _build_candidate_pairs(
        _with_signatures(images, "wanted", spec, blocking.columns),
        _with_signatures(candidates, "row", spec, blocking.columns),
        *_plan_salting(request_blocks, row_blocks, scratch),
    )
    groups = scratch.save(_group_by_agreement(pairs, spec, blocking.columns)).rows
    weighted = with_columns(
        _with_similar_count(groups), odds=f"exp({_fit_log_odds(groups, spec)}) / alike"
    )
    total_odds_expr = "sum(odds * candidates)"
    score_expr = f"round(odds / (1 + {total_odds_expr} OVER ({_LETTER_WINDOW})), 9)"
    scored = with_columns(weighted, score=score_expr)
    above_threshold = scored.filter(f"score >= {min_score}")
    best_matches = top_per_key(above_threshold, LETTER_ID, "struct(score, rank)")
    best_matches = salted_join(
        best_matches, ranks, ["rank"], LETTER_ID, longest=request_blocks.count
    )
    suggested_keys = (
        f"{key} AS {identifier(f'suggested_{name}')}"
        for key, name in zip(keys, spec.key)
    )
    return unmatched.select(*LETTER_ID, "held_out").join(
        best_matches.selectExpr(*LETTER_ID, *suggested_keys, "score"), LETTER_ID, "left"
    )


def _assign_blocks(
    unmatched: DataFrame,
    rows: DataFrame,
    blocking: _BlockingScheme,
    keys: list[str],
    scratch: ScratchSpace,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return the ``blocks`` of each dead letter and of each row key, smallest first.

    A block is the set of rows matched by a lookup. Lookups that match the same rows share a block.
    Each key also gets a numeric ``rank`` that preserves key order.
    """
    request_probes = scratch.save(blocking.requests(unmatched))
    anchors = scratch.save(request_probes.rows.select("anchor", "places").distinct())
    distinct_probes = scratch.save(request_probes.rows.select("probe").distinct())
    row_probes = _generate_row_probes(
        blocking.with_forms(rows, "row"), anchors, keys, scratch
    )
    matches = scratch.save(
        broadcast_or_salted_join(row_probes, distinct_probes, ["probe"], keys)
    )
    key_checksum_expr = f"sum(CAST(xxhash64({', '.join(keys)}) AS DECIMAL(20)))"
    block_expr = f"struct(count(1) AS holders, xxhash64(count(1), {key_checksum_expr}) AS block) AS block"
    blocks = scratch.save(matches.rows.groupBy("probe").agg(F.expr(block_expr)))

    def collect_blocks(probes: MaterializedTable, id_columns: list[str]) -> DataFrame:
        grouped = broadcast_or_salted_join(
            probes.rows, blocks, ["probe"], id_columns
        ).groupBy(*id_columns)
        return grouped.agg(F.expr("sort_array(collect_set(block)) AS blocks"))

    ranked = with_columns(
        collect_blocks(matches, keys).orderBy(*keys),
        rank="monotonically_increasing_id()",
    )
    return scratch.save(collect_blocks(request_probes, LETTER_ID)), scratch.save(ranked)


def _generate_row_probes(
    rows: DataFrame, anchors: MaterializedTable, keys: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Return each row's key with the ``probe`` of every lookup whose anchor is in its ``forms``.

    Exploded forms carry only a row hash. Carrying the full array would move dozens of times more
    data.
    """
    row_hash_expr = f"xxhash64({', '.join(keys)}, forms) AS holder"
    row_forms = scratch.save(rows.selectExpr(*keys, "forms", row_hash_expr)).rows
    exploded_forms = row_forms.selectExpr(
        "holder", "explode(array_compact(forms)) AS anchor"
    )
    anchor_matches = broadcast_or_salted_join(
        exploded_forms, anchors, ["anchor"], ["holder"]
    )
    row_lookups = anchor_matches.groupBy("holder").agg(
        F.expr("collect_set(places) AS lookups")
    )
    exploded_lookups = with_columns(
        row_forms.join(row_lookups.hint("merge"), "holder"), places="explode(lookups)"
    )
    return scratch.save(
        exploded_lookups.selectExpr(f"{_PROBE_HASH_EXPR} AS probe", *keys)
    ).rows


def _with_labels(
    images: DataFrame, reviews: DataFrame, ranks: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add ``label``: the reviewed key's rank, -1 if it has none, null if unreviewed or held out."""
    review_keys = list(map(identifier, spec.key))
    keys = key_columns(spec)
    latest_reviews = top_per_key(
        reviews, LETTER_ID, f"struct(reviewed_at, {', '.join(review_keys)})"
    )
    latest_reviews = latest_reviews.selectExpr(*LETTER_ID, *review_keys).toDF(
        *LETTER_ID, *keys
    )
    labels = salted_join(latest_reviews, ranks, keys, LETTER_ID, "left")
    labels = labels.selectExpr(*LETTER_ID, "nvl(rank, -1) AS label")
    return with_columns(
        images.join(labels, LETTER_ID, "left"), label="IF(NOT held_out, label, NULL)"
    )


def _plan_salting(
    request_blocks: MaterializedTable,
    row_blocks: MaterializedTable,
    scratch: ScratchSpace,
) -> tuple[int, DataFrame]:
    """Return the task count and the ``salts`` for blocks that exceed one task's share of pairs."""
    per_block = request_blocks.rows.selectExpr("inline(blocks)").groupBy("block")
    pair_counts = scratch.save(
        per_block.agg(F.expr("sum(holders) AS pairs")), pairs="nvl(sum(pairs), 1)"
    )
    total_pairs = pair_counts.figures["pairs"]
    slice_size = slice_rows(pair_counts.rows)
    min_tasks = min(
        total_pairs // slice_size + 1, SLICES_PER_CORE * cores(pair_counts.rows)
    )
    num_tasks = max(min_tasks, (request_blocks.count + row_blocks.count) // slice_size)
    salt_counts = pair_counts.rows.selectExpr(
        "block", f"ceil(pairs / {total_pairs / num_tasks}D) AS salts"
    )
    return num_tasks, salt_counts.filter("salts > 1")


def _build_candidate_pairs(
    images: DataFrame, candidates: DataFrame, num_tasks: int, salt_counts: DataFrame
) -> DataFrame:
    """Join images to their candidates, keeping each pair only in its ``narrowest`` shared block."""

    def partition_by_block(df: DataFrame, prefix: str, salt_expr: str) -> DataFrame:
        exploded = df.selectExpr("*", "posexplode(blocks.block) AS (place, block)")
        narrower_blocks = "slice(blocks.block, 1, place)"
        dedup_columns = {
            f"{prefix}_narrower": narrower_blocks,
            f"{prefix}_bits": _bitmask_expr(narrower_blocks),
        }
        exploded = with_columns(
            exploded, narrowest="blocks[place].holders", **dedup_columns
        )
        salted = with_columns(
            exploded.join(F.broadcast(salt_counts), "block", "left"), salt=salt_expr
        )
        return salted.drop("blocks", "place", "salts").repartition(
            num_tasks, "block", "salt"
        )

    salted_candidates = partition_by_block(
        candidates, "row", "pmod(xxhash64(rank), nvl(salts, 1))"
    ).drop("narrowest")
    replicated_images = partition_by_block(
        images, "wanted", "explode(sequence(0L, nvl(salts, 1) - 1))"
    )
    pairs = replicated_images.join(salted_candidates.hint("merge"), ["block", "salt"])
    return pairs.filter(
        "(wanted_bits & row_bits) = 0 OR NOT arrays_overlap(wanted_narrower, row_narrower)"
    )


def _group_by_agreement(
    pairs: DataFrame, spec: TableSpec, columns: list[str]
) -> DataFrame:
    """Count each dead letter's ``candidates`` that must score equally, keeping the max ``rank``.

    ``examples`` counts the labeled pairs and ``hits`` the true matches. All aggregates are numeric
    so that Spark uses hash aggregation. A struct or string would force it to sort pairs on disk.
    """
    level_columns = {
        column: f"level_{spec.comparable.index(column)}" for column in columns
    }
    compared = with_columns(
        pairs,
        **{
            name: _agreement_level_expr(spec, column)
            for column, name in level_columns.items()
        },
    )
    groups = compared.groupBy(*LETTER_ID, "narrowest", *level_columns.values()).agg(
        F.expr("count(1) AS candidates"),
        F.expr("max(rank) AS rank"),
        F.expr("count(label) AS examples"),
        F.expr("count_if(label = rank) AS hits"),
    )
    levels = (
        f"nullif({level_columns.get(column, MISSING)}, {MISSING})"
        for column in spec.comparable
    )
    return with_columns(groups, agreement=f"array({', '.join(levels)})").drop(
        *level_columns.values()
    )


def _with_similar_count(groups: DataFrame) -> DataFrame:
    """Add ``alike``, the number of similar rows by which each candidate's odds are divided."""
    peers_expr = f"collect_list(struct(agreement, candidates)) OVER ({_LETTER_WINDOW})"
    is_worse_expr = (
        "zip_with(_peer.agreement, agreement, (_its, _own) -> (_its > _own) IS TRUE)"
    )
    peer_count_expr = f"IF(array_contains({is_worse_expr}, true), 0, _peer.candidates)"
    similar_count_expr = f"least(narrowest, aggregate(peers, 0L, (_sum, _peer) -> _sum + {peer_count_expr})) AS alike"
    return with_columns(groups, peers=peers_expr).selectExpr(
        *LETTER_ID, "agreement", "candidates", "rank", similar_count_expr
    )


class _BlockingScheme:
    """Encodes rows and images as ``forms``: hashes of each column's normalized and fuzzy values.

    A blocking lookup requires equal forms at the indices in ``places``. As in ``lookup``, the
    first of those forms is the ``anchor``, which determines the lookups that a row may match.
    """

    def __init__(self, spec: TableSpec, images: DataFrame):
        cardinality_exprs = (
            f"approx_count_distinct({v})" for v in fields("wanted", spec.comparable)
        )
        cardinality = dict(
            zip(spec.comparable, images.selectExpr(*cardinality_exprs).first())
        )
        blocking_columns = (
            sorted(
                filter(cardinality.get, cardinality), key=cardinality.get, reverse=True
            )
            or spec.key
        )
        self.columns = list(blocking_columns)
        self._types = {
            column: spec.schema[column].dataType for column in blocking_columns
        }

    def with_forms(
        self, rows: DataFrame, struct_column: str, shift: str = "0"
    ) -> DataFrame:
        normalized = {column: field(struct_column, column) for column in self._types}
        for column, value in normalized.items():
            if self._types[column] == StringType():
                normalized[column] = (
                    rf"lower(regexp_replace({value}, r'[^\p{{L}}\p{{N}}]', ''))"
                )
        forms = (
            f"IF({field('plain', column)} IS NULL, NULL, xxhash64({index}, {form}))"
            for index, (column, form) in enumerate(self._forms(shift))
        )
        rows = expand_struct(rows, named_struct({"plain": named_struct(normalized)}))
        return expand_struct(
            rows, named_struct({"forms": f"array({', '.join(forms)})"})
        )

    def requests(self, images: DataFrame) -> DataFrame:
        """Build lookups on each form, on the other columns' normalized values, and on both."""
        columns, index_sets = [column for column, _ in self._forms("0")], set()
        for index, column in enumerate(columns):
            other_indices = [
                columns.index(other) for other in self._types if other != column
            ]
            index_sets |= {
                (index,),
                tuple(sorted([index, *other_indices])),
                tuple(other_indices),
            }
        index_arrays = ", ".join(
            f"array({', '.join(map(str, indices))})" for indices in sorted(index_sets)
        )
        shifted = with_columns(images, shift="explode(array(-1, 0, 1))")
        shifted = self.with_forms(shifted, "wanted", "shift")
        non_null_filter = (
            "_places -> filter(_places, _place -> forms[_place] IS NOT NULL)"
        )
        lookups = with_columns(
            shifted,
            places=f"explode(transform(array({index_arrays}), {non_null_filter}))",
        )
        select_exprs = (
            *LETTER_ID,
            "places",
            "forms[places[0]] AS anchor",
            f"{_PROBE_HASH_EXPR} AS probe",
        )
        return lookups.filter("size(places) > 0").selectExpr(*select_exprs).distinct()

    def _forms(self, shift: str) -> Iterator[tuple[str, str]]:
        for column in self._types:
            normalized = field("plain", column)
            yield from (
                (column, form)
                for form in (normalized, *self._rough(column, normalized, shift))
            )

    def _rough(self, column: str, value: str, shift: str) -> list[str]:
        """Return fuzzy blocking keys matching values ``shift`` characters, days or buckets away."""
        match self._types[column]:
            case StringType():
                length = f"(length({value}) + {shift})"
                boundaries = [
                    f"int({length} * {segment} DIV {GAPS + 1})"
                    for segment in range(GAPS + 2)
                ]
                return [
                    f"{length}, left({value}, {start}), right({value}, {length} - {stop})"
                    for start, stop in zip(boundaries, boundaries[2:])
                ]
            case DateType() | TimestampNTZType() | TimestampType():
                return [f"unix_date(date({value})) + {shift}"]
            case FractionalType():
                return [
                    f"rint(log({1 / (1 - TOLERANCE)}D, abs(double({value})))) + {shift}"
                ]
        return []


def _bitmask_expr(hashes: str) -> str:
    """Return SQL for a 64-bit mask that sets one bit for each hash in an array."""
    return f"aggregate({hashes}, 0L, (_bits, _hash) -> _bits | shiftleft(1L, int(_hash & 63)))"


def _signature_column(spec: TableSpec, struct_column: str, column: str) -> str:
    return f"{struct_column}_gauge_{spec.comparable.index(column)}"


def _with_signatures(
    rows: DataFrame, struct_column: str, spec: TableSpec, columns: list[str]
) -> DataFrame:
    """Prune the struct to ``columns`` and add a numeric signature of each for fast comparison.

    A string's signature sets one bit per character bigram. An edit clears at most two bits.
    """
    values = dict(zip(columns, fields(struct_column, columns)))
    signatures = {}
    for column, value in values.items():
        match spec.schema[column].dataType:
            case StringType():
                prefix = f"left(lower(trim({value})), {SIGNATURE_CHARS})"
                bigrams = f"regexp_extract_all({prefix}, '(?s)(?=(..)).', 1)"
                signature = _bitmask_expr(
                    f"transform({bigrams}, _pair -> xxhash64(_pair))"
                )
            case DateType() | TimestampNTZType() | TimestampType():
                signature = f"unix_date(date({value}))"
            case FractionalType():
                signature = f"double({value})"
            case _:
                signature = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        signatures[_signature_column(spec, struct_column, column)] = signature
    return with_columns(rows, **signatures, **{struct_column: named_struct(values)})


def _agreement_level_expr(spec: TableSpec, column: str) -> str:
    """Return SQL for the agreement level, comparing values only if signatures are inconclusive."""
    wanted = field("wanted", column)
    stored = field("row", column)
    wanted_sig = _signature_column(spec, "wanted", column)
    stored_sig = _signature_column(spec, "row", column)
    match spec.schema[column].dataType:
        case StringType():
            missing_bits = f"greatest(bit_count({wanted_sig} & ~{stored_sig}), bit_count({stored_sig} & ~{wanted_sig}))"
            edit_distance = f"levenshtein(lower(trim({wanted})), lower(trim({stored})), {MAX_EDIT_DISTANCE})"
            is_near = (
                f"{missing_bits} <= {2 * MAX_EDIT_DISTANCE} AND {edit_distance} >= 0"
            )
        case DateType() | TimestampNTZType() | TimestampType():
            is_near = f"abs({wanted_sig} - {stored_sig}) <= 1"
        case FractionalType():
            is_near = (
                f"abs({wanted_sig} - {stored_sig}) <= {TOLERANCE} * abs({stored_sig})"
            )
        case _:
            is_near = "false"
    return f"""CASE WHEN {wanted_sig} IS NULL OR {stored_sig} IS NULL THEN {MISSING}
        WHEN {wanted_sig} = {stored_sig} AND {wanted} = {stored} THEN {EQUAL}
        WHEN {is_near} THEN {NEAR} ELSE {DIFFERENT} END"""


def _fit_log_odds(groups: DataFrame, spec: TableSpec) -> str:
    """Fit match weights from per-column counts and return SQL for the log odds of a match."""
    # The appended element counts the pairs themselves, which gives the prior odds.
    labeled_levels = groups.filter("examples > 0").selectExpr(
        "examples",
        "hits",
        f"posexplode(array_append(agreement, {EQUAL})) AS (place, level)",
    )
    level_totals = (
        labeled_levels.groupBy("place", "level")
        .agg(F.sum("hits"), F.sum("examples"))
        .collect()
    )
    counts = Counter()
    for index, level, num_matches, num_examples in level_totals:
        counts[True, index, level], counts[False, index, level] = (
            num_matches,
            num_examples - num_matches,
        )

    def estimate_probability(is_match: bool, index: int, level: int) -> float:
        total = sum(counts[is_match, index, other] for other in AGREEMENTS)
        pseudocount = PRIOR_WEIGHT * PRIOR_PROBABILITIES[is_match][level]
        return (counts[is_match, index, level] + pseudocount) / (total + PRIOR_WEIGHT)

    num_columns = len(spec.comparable)
    terms = [
        f"{math.log((counts[True, num_columns, EQUAL] + 1) / (counts[False, num_columns, EQUAL] + 1))}D"
    ]
    for index in range(num_columns):
        weights = (
            f"WHEN {level} THEN {math.log(estimate_probability(True, index, level) / estimate_probability(False, index, level))}D"
            for level in AGREEMENTS
        )
        terms.append(f"CASE agreement[{index}] {' '.join(weights)} ELSE 0 END")
    return " + ".join(terms)
