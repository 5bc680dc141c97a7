"""Find chains and connected components among changes in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import ScratchSpace
from lakeward.functions.sql import field, fields, identifier, named_struct
from lakeward.operators import envelopes
from lakeward.operators.changelog import ACCEPTED, is_key_change
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.skew import (
    with_window_aggregates,
    salted_join,
    coalesce_if_small,
    upcoming,
)
from lakeward.spec import TableSpec


def resolve_chains(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve acyclic links ``(link, successor, value)`` to their final ``value`` and ``hops``.

    Uses pointer jumping: each iteration points a link at its successor's successor, doubling the
    distance covered. Resolved links are not written again.
    """
    pending_count = "count(successor)"
    current = scratch.save(with_columns(links, hops="1"), pending=pending_count)
    resolved = []
    while current.figures["pending"]:
        successors = union_all([current.rows, *resolved]).selectExpr(
            "link AS successor", "successor AS further", "value", "hops AS more_hops"
        )
        unresolved = current.rows.filter("successor IS NOT NULL").drop("value")
        next_links = salted_join(
            unresolved,
            successors,
            ["successor"],
            ["link"],
            longest=current.figures["pending"],
        ).selectExpr(
            "link", "further AS successor", "value", "hops + more_hops AS hops"
        )
        resolved.append(current.rows.filter("successor IS NULL"))
        current = scratch.save(next_links, pending=pending_count)
    return union_all([current.rows, *resolved]).drop("successor")


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``vertex`` of the edges ``(a, b)`` with its connected ``component``.

    Each iteration merges every vertex into the one with the smallest hash within two hops. This
    shrinks any graph by a constant factor and collapses a star in one iteration (local
    contraction; Łącki, Mirrokni and Włodarczyk, 2018).
    """
    graph = scratch.save(edges.distinct())
    contractions = []
    while graph.count:
        min_label = F.expr(
            f"min_by(component, xxhash64({len(contractions)}, component)) AS component"
        )
        pairs = coalesce_if_small(graph)
        adjacency = pairs.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (vertex, component)"
        )
        adjacency = adjacency.distinct()
        one_hop_labels = adjacency.groupBy(F.expr("vertex AS neighbour")).agg(min_label)
        two_hop_labels = salted_join(
            adjacency.toDF("vertex", "neighbour"),
            one_hop_labels,
            ["neighbour"],
            ["vertex"],
            longest=graph.count,
        )
        contraction = scratch.save(two_hop_labels.groupBy("vertex").agg(min_label))
        for endpoint, other_endpoint in ("ab", "ba"):
            labels = coalesce_if_small(contraction).toDF(endpoint, f"new_{endpoint}")
            pairs = salted_join(
                pairs, labels, [endpoint], [other_endpoint], longest=graph.count
            )
        pairs = pairs.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        contractions.append(contraction)
        graph = scratch.save(pairs.filter("a != b").distinct())

    components = (
        contractions.pop().rows
        if contractions
        else graph.rows.toDF("vertex", "component")
    )
    for contraction in reversed(contractions):
        final_labels = components.selectExpr(
            "vertex AS component", "component AS final"
        )
        joined = salted_join(
            contraction.rows,
            final_labels,
            ["component"],
            ["vertex"],
            "left",
            contraction.count,
        )
        components = joined.selectExpr(
            "vertex", "coalesce(final, component) AS component"
        )
    return scratch.save(components).rows if contractions else components


def key_lineage(
    validated: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    """For each key-changing update, return the record's final key and the hops to reach it."""

    def build_key_struct(row: str) -> str:
        return named_struct(dict(zip(spec.key, fields(row, spec.key))))

    key_changes = scratch.save(
        validated.filter(is_key_change(spec)).selectExpr(
            "partition_id",
            "msg_offset",
            f"{envelopes.ARRIVAL_ORDER} AS link",
            f"{build_key_struct('old.row_0')} AS old",
            f"{build_key_struct('new.row_0')} AS new",
        )
    )
    key_events = key_changes.rows.selectExpr(
        "link", "stack(2, old, true, new, false) AS (value, leaves)"
    )
    aggregates = {"successor": upcoming("IF(leaves, link, NULL)")}
    links = with_window_aggregates(
        key_events, ["value"], "link", aggregates, scratch, key_changes.count
    )
    final_keys = resolve_chains(links.filter("NOT leaves").drop("leaves"), scratch)
    key_exprs = (
        f"{field(column, name)} AS {identifier(f'{prefix}_{name}')}"
        for prefix, column in (("old", "old"), ("new", "new"), ("final", "value"))
        for name in spec.key
    )
    return key_changes.rows.join(final_keys, "link").selectExpr(
        "partition_id", "msg_offset", *key_exprs, "hops"
    )


def replay_groups(changelog: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Group the transactions from ``validate_feeds`` so that no two groups modify the same row."""
    accepted = changelog.filter(f"verdict = '{ACCEPTED}'")
    changes = with_columns(accepted, vertex=envelopes.member("TRANSACTION_ID"))
    row_keys = ["topic", "row_key"]
    writes = scratch.save(
        changes.filter("vertex IS NOT NULL").select("vertex", *row_keys).distinct()
    )
    # Linking each transaction to its row's lowest ID gives the same components as linking all pairs.
    hubs = writes.rows.groupBy(*row_keys).agg(F.expr("min(vertex) AS hub"))
    edges = salted_join(writes.rows, hubs, row_keys, ["vertex"], longest=writes.count)
    components = connected_components(
        edges.selectExpr("vertex AS a", "hub AS b"), scratch
    )
    transactions = components.withColumnRenamed("vertex", "transaction_id")
    groups = transactions.groupBy("component").agg(
        F.expr("min(transaction_id) AS group_id"), F.expr("count(1) AS group_size")
    )
    return salted_join(
        transactions, groups, ["component"], ["transaction_id"], longest=writes.count
    ).drop("component")
