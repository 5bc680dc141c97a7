"""Find the rows that dead letters may affect, and partition both into independent groups.

A low-selectivity (``vague``) request, such as "level = 3", would connect the whole table. However,
a row's first change requires a unique match, so rows matched only by vague requests never change.
A vague request that matches two such rows is always ambiguous and needs no group.

Every other request has an edge to each stored row it matches. It can later match another row only
if a patch writes one of its lookup values and all of those values are stored or written somewhere.
Only then is it also linked to every row or patch that holds or writes its rarest value. A patch
that changes a row's key is linked to its target key. The groups are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import MaterializedTable, ScratchSpace
from lakeward.functions.sql import field, fields, named_struct
from lakeward.operators.frames import with_columns, top_per_key, union_all
from lakeward.operators.graphs import connected_components
from lakeward.operators.merge import key_columns, with_key_columns
from lakeward.operators.repair.lookup import Lookup, cells
from lakeward.operators.skew import salted_join

# A lookup that matches more stored rows than this is flagged as vague (low selectivity).
MAX_PRECISE_MATCHES = 24


class RepairScope:
    """The requests of a ``Lookup`` and their candidate ``rows``, found in one scan.

    Attributes:
        vague: The requests that are guaranteed to be ambiguous.
        letters: The remaining valid requests.
        rows: The rows those requests may change, once per matching probe key. If patches change
            keys, a key scan adds the ``bystander`` rows that they may conflict with.
        size: An upper bound on the number of requests and of rows that may change.
    """

    def __init__(self, lookup: Lookup, rows: DataFrame, scratch: ScratchSpace):
        self._lookup, self._scratch = lookup, scratch
        candidates, vague_flags = _find_candidate_rows(lookup, rows, scratch)
        valid = with_columns(
            lookup.requests.filter("defect IS NULL"), vertex="xxhash64(probe)"
        )
        if vague_flags is None:
            valid = with_columns(valid, vague="boolean(NULL)")
        else:
            valid = salted_join(
                valid, vague_flags, ["probe"], ["letter"], "left", lookup.size
            )
        self.vague = valid.filter("vague")
        self.letters = valid.filter("vague IS NOT TRUE")
        self._matched = with_columns(candidates.rows, vertex=self._place("row"))
        self.size = lookup.size + candidates.count
        self.rows = with_columns(self._matched, bystander="false")
        if lookup.moves:
            self.rows = union_all([self.rows, self._bystanders(rows)])

    def grouped(self) -> tuple[DataFrame, DataFrame]:
        """Return ``letters`` and ``rows``, each with a ``group`` column."""
        match_edges = self._matched.selectExpr("vertex AS a", "xxhash64(probe) AS b")
        edges = union_all([match_edges, self._claims(), *self._dependencies()])
        components = connected_components(edges, self._scratch)

        def with_group(df: DataFrame, *id_cols: str) -> DataFrame:
            joined = salted_join(df, components, ["vertex"], id_cols, "left", self.size)
            return with_columns(joined, group="nvl(component, vertex)")

        keys = key_columns(self._lookup.spec)
        return with_group(self.letters, "letter"), with_group(self.rows, *keys)

    def _dependencies(self) -> list[DataFrame]:
        """Link each patch-dependent request to its rarest value, and that value to all its sources.

        Requests initially flagged as vague also need these edges, as their matches are incomplete.
        """
        wanted_hashes, patch_hashes = (
            cells(row, self._lookup.columns) for row in ("wanted", "patch")
        )
        written_expr = f"explode(array_except({patch_hashes}, {wanted_hashes})) AS b"
        value_sources = union_all(
            [
                self._matched.selectExpr("vertex AS a", "explode(cells) AS b"),
                self.letters.selectExpr(
                    "vertex AS a", written_expr, "true AS is_written"
                ),
            ]
        ).filter("b IS NOT NULL")
        value_stats = value_sources.groupBy("b").agg(
            F.expr("count(1) AS holders"), F.expr("bool_or(is_written) AS is_written")
        )
        lookup_values = self.letters.selectExpr(
            "vertex AS a",
            "letter",
            "vague",
            f"explode(array_compact({wanted_hashes})) AS b",
        )
        rarest = (
            salted_join(
                lookup_values, value_stats, ["b"], ["letter"], "left", self.size
            )
            .groupBy("a")
            .agg(
                F.expr("min(struct(holders, b)).b AS b"),
                F.expr("count(holders) = count(1) AS is_possible"),
                F.expr("bool_or(is_written OR vague IS NOT NULL) AS depends"),
            )
            .filter("is_possible AND depends")
        )
        source_edges = salted_join(
            value_sources,
            rarest.select("b").distinct(),
            ["b"],
            ["a"],
            longest=self.size,
        )
        return [rarest.select("a", "b"), source_edges.select("a", "b")]

    def _place(self, row: str) -> str:
        """Build a hash expression over the ``key_written_together`` columns; null if unset."""
        values = fields(row, self._lookup.key_written_together)
        return f"IF({values[0]} IS NULL, NULL, xxhash64({', '.join(values)}))"

    def _claims(self) -> DataFrame:
        target_key_edges = self.letters.selectExpr(
            "vertex AS a", f"{self._place('patch')} AS b"
        )
        return target_key_edges.filter("b IS NOT NULL")

    def _bystanders(self, rows: DataFrame) -> DataFrame:
        """Find keys a key change may conflict with; each key part comes from a match or a patch."""
        spec = self._lookup.spec
        patches = with_columns(
            with_key_columns(self.letters, spec, "patch"), vertex=self._place("patch")
        )
        sources = union_all([self._matched, patches])
        hashed_keys = self._lookup.key_written_together
        other_keys = (
            alias
            for alias, name in zip(key_columns(spec), spec.key)
            if name not in hashed_keys
        )
        rows = with_columns(rows, vertex=self._place("row"))
        for join_key in ("vertex", *other_keys):
            rows = rows.join(sources.select(join_key).distinct(), join_key, "left_semi")
        key_only_fields = {
            c: field("row", c) if c in spec.key else "NULL" for c in spec.columns
        }
        row = F.expr(named_struct(key_only_fields)).cast(spec.row_type).alias("row")
        return rows.select(
            "vertex", *key_columns(spec), row, F.lit(True).alias("bystander")
        )


def _find_candidate_rows(
    lookup: Lookup, rows: DataFrame, scratch: ScratchSpace
) -> tuple[MaterializedTable, DataFrame | None]:
    """Return the rows a repair may change, and whether each initially ``vague`` probe remains so.

    One scan samples the matches of every probe key. In the rare case that nearly all of a vague
    probe's sampled rows may change, another scan checks its remaining matches.
    """
    keys = key_columns(lookup.spec)
    pending_requests = None
    candidates = []
    vague_samples = []
    rescanned_probes = []
    candidate_count = 0
    while True:
        sampled = scratch.save(
            _sample_matches(lookup, rows, pending_requests),
            precise="count_if(NOT vague)",
        )
        candidates.append(sampled.rows.filter("NOT vague"))
        candidate_count += sampled.figures["precise"]
        if sampled.count == candidate_count and not vague_samples:
            return sampled, None
        vague_samples.append(sampled.rows.filter("vague"))
        candidate_keys = with_columns(
            union_all(candidates).select(*keys), reached="true"
        )
        vague_probes = scratch.save(
            union_all(vague_samples)
            .join(candidate_keys, keys, "left")
            .groupBy("probe", "vague")
            .agg(F.expr("count_if(reached IS NULL) < 2 AS in_doubt")),
            in_doubt="count_if(in_doubt)",
        )
        if not vague_probes.figures["in_doubt"]:
            vague_flags = vague_probes.rows.drop("in_doubt")
            if rescanned_probes:
                vague_flags = union_all([vague_flags, *rescanned_probes]).groupBy(
                    "probe"
                )
                vague_flags = vague_flags.agg(F.expr("count(vague) > 0 AS vague"))
            return (
                MaterializedTable(union_all(candidates), candidate_count, {}),
                vague_flags,
            )
        pending_probes = vague_probes.rows.filter("in_doubt").select("probe")
        rescanned_probes.append(pending_probes)
        pending_requests = lookup.requests.join(pending_probes, "probe", "left_semi")
        vague_samples = [
            union_all(vague_samples).join(pending_probes, "probe", "left_anti")
        ]
        rows = rows.join(candidates[-1], keys, "left_anti")


def _sample_matches(
    lookup: Lookup, rows: DataFrame, request_subset: DataFrame | None
) -> DataFrame:
    """Return all matches of each selective probe, and a hash-based sample of each ``vague`` one."""
    keys = ", ".join(key_columns(lookup.spec))
    matches = lookup.probes_of(
        with_columns(rows, whole="row"), request_subset
    ).withColumnRenamed("whole", "row")
    hash_order = f"struct(xxhash64({keys}), {keys})"
    sampled = top_per_key(matches, ["probe"], hash_order, MAX_PRECISE_MATCHES + 1)
    return with_columns(
        sampled, vague=f"count(1) OVER (PARTITION BY probe) > {MAX_PRECISE_MATCHES}"
    )
