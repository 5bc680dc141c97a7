"""Exact Jaccard similarity join on word shingles, using parity sketches.

1. Sketch each document for its size bands and count how many other documents share each segment.
   Most documents have too many unique segments to match anything and are pruned here.
2. Deduplicate the remaining shingle sets and use each set's rarest segments as its join keys.
3. Instead of generating all pairs that share a segment, first verify each set against one *pivot*,
   its most typical candidate. This resolves a group of near-duplicates in linear time.
4. Compare sets that share a segment but are not yet known to be connected, in tiles of bounded
   size. This ensures that no link is missed and no task holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import MaterializedTable
from lakeward.llm import arrays
from lakeward.llm.arrays import pack, unpack
from lakeward.llm.corpus import Steps, persist_result, select_texts, exclude_documents
from lakeward.llm.parity_sketch import JaccardThreshold, Tile, digest, shingle_sets
from lakeward.llm.sharded import CELLS_SCHEMA, ShardPartitioner, exchange_counts
from lakeward.operators.frames import with_columns, top_per_key
from lakeward.operators.graphs import connected_components
from lakeward.operators.skew import broadcast_if_small, measured_broadcasts, salted_join

# Approximate number of shingles per side of a tile. Each set counts as at least MIN_SET_SIZE.
TILE_SHINGLES = 1 << 20
MIN_SET_SIZE = 256

_BLOCKS_SCHEMA = "doc_ids array<bigint>, digests array<binary>, sizes binary, keys binary, n_keys bigint"
_PROFILES_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, oddness float, keys array<bigint>"
)
_TILE_ASSIGNMENT_COLUMNS = ("tile", "digest", "keys", "label", "probes", "is_indexed")


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is split on whitespace and ASCII letters are lowercased. A document's shingle set holds its
    distinct sequences of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents are linked if the Jaccard similarity of their sets is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. ``tile_shingles`` bounds
    per-task memory and does not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other rows each row is linked to. Pairs
    are never materialized as rows, but the cost becomes quadratic in the number of distinct
    near-duplicates in a group.

    Null texts and texts without words have an empty set and no links. Rows with a null id also
    have no links, and their component is null. Repeated rows count as duplicates of each other.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    similarity = JaccardThreshold.of(threshold)
    texts = select_texts(documents)
    with measured_broadcasts(documents.sparkSession), Steps(
        documents.sparkSession
    ) as scratch:
        profiles = _build_profiles(texts, shingle_words, similarity, scratch)
        joinable = profiles.rows.filter("size(keys) > 0")
        distinct_sets = scratch.save(
            top_per_key(joinable, ["digest"], "doc_id", first=True)
        )
        candidates = _find_candidate_sets(distinct_sets, scratch)
        verifier = _TileVerifier(
            _sets(texts, candidates, shingle_words, scratch),
            similarity,
            tile_shingles,
            scratch,
        )
        labelled = verifier.verify_pivots(candidates)
        pivot_links = labelled.rows.filter("digest != label").selectExpr(
            "digest AS a", "label AS b"
        )
        components = connected_components(
            pivot_links.unionByName(verifier.remaining_links(labelled)), scratch
        )

        assigned = distinct_sets.rows.join(
            components.toDF("digest", "component"), "digest", "left"
        )
        assigned = scratch.save(
            assigned.selectExpr("doc_id", "digest", "nvl(component, digest) AS root")
        )
        component_ids = assigned.rows.groupBy("root").agg(
            F.expr("min(doc_id) AS component_id")
        )
        clusters = salted_join(
            assigned.rows, component_ids, ["root"], ["digest"], longest=assigned.count
        )
        clusters, link_count_exprs = clusters.select("digest", "component_id"), []
        if count_links:
            copy_counts = scratch.save(
                joinable.groupBy("digest").agg(F.expr("count(1) AS copies"))
            )
            clusters = clusters.join(
                verifier.link_counts(candidates, copy_counts.rows), "digest"
            )
            link_count_exprs = ["IF(doc_id IS NULL, 0, nvl(n_links, 0)) AS n_links"]
        joined = salted_join(
            profiles.rows, clusters, ["digest"], ["doc_id"], "left", profiles.count
        )
        component_id_expr = (
            "IF(doc_id IS NULL, NULL, nvl(component_id, doc_id)) AS component_id"
        )
        return persist_result(
            joined.selectExpr(
                "doc_id", "n_shingles", component_id_expr, *link_count_exprs
            )
        ).rows


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from ``cluster_near_duplicates``.

    All columns are preserved. If that document's row is repeated, only one copy is kept.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, threshold)
    retained = exclude_documents(documents, clusters.filter("doc_id != component_id"))
    retained_counts = clusters.filter("doc_id = component_id").groupBy("doc_id").count()
    duplicate_ids = persist_result(retained_counts.filter("count > 1").drop("count"))
    if not duplicate_ids.count:
        return retained
    duplicates = retained.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    return exclude_documents(retained, duplicate_ids.rows).unionByName(
        duplicates.dropDuplicates(["doc_id", "text"])
    )


def _build_profiles(
    texts: DataFrame, shingle_words: int, similarity: JaccardThreshold, scratch: Steps
) -> MaterializedTable:
    """Compute each row's shingle set digest, join ``keys`` and segment rarity (``oddness``)."""

    def sketch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            sets = list(shingle_sets(block["text"], shingle_words))
            keys = [
                similarity.keys(s, band)
                for s in sets
                for band in similarity.bands(len(s))
            ]
            keys = np.concatenate([np.zeros(0, np.uint64), *keys])
            yield pa.record_batch(
                {
                    "doc_ids": arrays.to_single_list_array(block["doc_id"]),
                    "digests": [list(map(digest, sets))],
                    "sizes": [pack(np.array(list(map(len, sets))))],
                    "keys": [pack(keys)],
                    "n_keys": [len(keys)],
                }
            )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.iter_rows(batches):
            keys, counts = np.unique(unpack(row["keys"], np.uint64), return_counts=True)
            yield partitioner.cells(row["block"].as_py(), keys, counts)

    def profile_block(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        row = arrays.first_row(block)
        sizes = unpack(row["sizes"])
        keys = unpack(row["keys"], np.uint64)
        distinct_keys, inverse = arrays.distinct(keys)
        counts = partitioner.read(key_counts, distinct_keys, 1)[0][inverse] // 2
        probes = []
        rarity = np.zeros(len(sizes), np.float32)
        stop = 0
        for i, size in enumerate(sizes.tolist()):
            band_probes = [keys[:0]]
            for band in similarity.bands(size):
                band_slice = slice(stop, stop := stop + similarity.segments(band))
                band_probes.append(
                    similarity.probes(size, band, keys[band_slice], counts[band_slice])
                )
            probes.append(np.concatenate(band_probes))
            if len(probes[-1]):
                rarity[i] = np.mean(1 / counts[band_slice])
        return pa.table(
            {
                "doc_id": row["doc_ids"].values,
                "digest": row["digests"].values,
                "n_shingles": sizes,
                "oddness": rarity,
                "keys": pa.array(probes).cast(pa.list_(pa.int64())),
            }
        )

    with Steps(texts.sparkSession) as sketch_scratch:
        sketches = with_columns(
            texts.mapInArrow(sketch_blocks, _BLOCKS_SCHEMA),
            block="monotonically_increasing_id()",
        )
        blocks = sketch_scratch.save(sketches, keys="sum(n_keys)")
        partitioner = ShardPartitioner.holding(blocks.figures["keys"])
        key_counts = exchange_counts(
            blocks.rows.select("block", "keys").mapInArrow(count_keys, CELLS_SCHEMA)
        )
        cogrouped = blocks.rows.groupBy("block").cogroup(key_counts.groupBy("block"))
        profiles = cogrouped.applyInArrow(profile_block, _PROFILES_SCHEMA)
        return scratch.save(
            with_columns(profiles, keys="IF(doc_id IS NULL, array(), keys)")
        )


def _find_candidate_sets(
    distinct_sets: MaterializedTable, scratch: Steps
) -> MaterializedTable:
    """Return the sets that share a key with another set, with their shared ``keys`` and ``pivot``."""
    postings = with_columns(distinct_sets.rows, key="explode(keys)").drop("keys")
    buckets = postings.groupBy("key").agg(
        F.expr("count(1) AS holders"), F.expr("min(struct(oddness, digest)) AS typical")
    )
    shared_keys = buckets.filter("holders > 1")
    matched = salted_join(
        postings, shared_keys, ["key"], ["digest"], longest=distinct_sets.count
    )
    per_set = matched.groupBy("digest", "doc_id", "n_shingles").agg(
        F.expr("collect_list(key) AS keys"), F.expr("min(typical) AS typical")
    )
    return scratch.save(with_columns(per_set, pivot="typical.digest"))


def _sets(
    texts: DataFrame, candidates: MaterializedTable, shingle_words: int, scratch: Steps
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing every document's set."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches, arrays.PIECE_BYTES):
            sets = list(shingle_sets(block["text"], shingle_words))
            serialized = [shingles.tobytes() for shingles in sets]
            yield pa.record_batch(
                {"digest": list(map(digest, sets)), "shingles": serialized}
            )

    candidate_ids = MaterializedTable(
        candidates.rows.select("doc_id"), candidates.count, {}
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    )
    sets = scratch.save(
        candidate_texts.mapInArrow(compute_shingles, "digest binary, shingles binary")
    )
    has_duplicates = sets.count > candidates.count
    return top_per_key(sets.rows, ["digest"], "digest") if has_duplicates else sets.rows


class _TileVerifier:
    """Verifies candidates in tiles, sending a set once per tile rather than once per comparison."""

    def __init__(
        self,
        sets: DataFrame,
        similarity: JaccardThreshold,
        shingles: int,
        scratch: Steps,
    ):
        self._sets = sets
        self._similarity = similarity
        self._steps = scratch
        self._pieces = (
            f"ceil(sum(greatest(n_shingles, {MIN_SET_SIZE})) / {shingles}) AS pieces"
        )

    def verify_pivots(self, candidates: MaterializedTable) -> MaterializedTable:
        """Add ``label``: the pivot's digest if the set links to it, otherwise its own digest."""
        non_pivots = candidates.rows.filter("digest != pivot")
        pivot_groups = non_pivots.groupBy("pivot").agg(F.expr(self._pieces))
        probe_side = salted_join(
            non_pivots, pivot_groups, ["pivot"], ["digest"], longest=candidates.count
        )
        probe_side = with_columns(
            probe_side, piece="pmod(xxhash64(digest), pieces)", probes="true"
        )
        pivots = with_columns(candidates.rows, pivot="digest").join(
            pivot_groups, "pivot"
        )
        pivots = with_columns(
            pivots, piece="explode(sequence(0, pieces - 1))", probes="false"
        )
        assignments = with_columns(
            probe_side.unionByName(pivots),
            tile="xxhash64(pivot, piece)",
            is_indexed="NOT probes",
            label="digest",
        )
        labelled = candidates.rows.join(
            self._links(assignments).toDF("digest", "label"), "digest", "left"
        )
        return self._steps.save(with_columns(labelled, label="nvl(label, digest)"))

    def remaining_links(self, labelled: MaterializedTable) -> DataFrame:
        """Find links between sets that share a key but have different labels."""
        return self._links(self._seats(labelled))

    def link_counts(
        self, candidates: MaterializedTable, copy_counts: DataFrame
    ) -> DataFrame:
        """Compute each set's ``n_links``: its other copies plus all copies of its linked sets."""
        similarity = self._similarity

        def count_tile_links(tile: pa.Table) -> pa.Table:
            counts = _load_tile(tile, similarity).link_counts(tile["copies"].to_numpy())
            return pa.table({"digest": tile["digest"], "n_links": counts})

        assignments = self._seats(
            MaterializedTable(
                with_columns(candidates.rows, label="digest"), candidates.count, {}
            )
        )
        tile_rows = assignments.select(*_TILE_ASSIGNMENT_COLUMNS).join(
            self._sets.join(copy_counts, "digest"), "digest"
        )
        cross_set_counts = tile_rows.groupBy("tile").applyInArrow(
            count_tile_links, "digest binary, n_links bigint"
        )
        counts = cross_set_counts.unionByName(
            copy_counts.selectExpr("digest", "copies - 1 AS n_links")
        )
        return counts.groupBy("digest").agg(F.expr("sum(n_links) AS n_links"))

    def _seats(self, labelled: MaterializedTable) -> DataFrame:
        """Assign tiles so that two sets with a common key and different labels share exactly one.

        Each partition (``part``) is hashed into chunks (``piece``). A set goes to the tiles that
        pair its chunk with the chunks of every partition containing one of its keys. Sets with a
        common key are usually in the same region, so a key spans few partitions.
        """
        unresolved = self._steps.save(_find_unresolved_sets(labelled))
        join = partial(salted_join, identity=["digest"], longest=unresolved.count)
        partitions = unresolved.rows.groupBy("part").agg(F.expr(self._pieces))
        postings = with_columns(unresolved.rows, key="explode(keys)").drop("keys")
        key_partitions = postings.selectExpr("key", "part AS other").distinct()
        partition_matches = (
            join(postings, key_partitions, ["key"])
            .filter("part != other OR NOT is_connected")
            .groupBy("digest", "label", "part", "other")
            .agg(F.expr("collect_list(key) AS keys"))
        )
        with_chunk_counts = join(
            join(partition_matches, partitions, ["part"]),
            partitions.toDF("other", "others"),
            ["other"],
        )
        chunk_pairs = with_columns(
            with_columns(with_chunk_counts, piece="explode(sequence(0, others - 1))"),
            own="array(part, pmod(xxhash64(digest), pieces))",
            met="array(other, piece)",
        )
        tile_expr = "xxhash64(least(own, met), greatest(own, met))"
        return with_columns(
            chunk_pairs, tile=tile_expr, probes="own <= met", is_indexed="own >= met"
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        similarity = self._similarity

        def find_tile_links(tile: pa.Table) -> pa.Table:
            labels = (
                tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            links = _load_tile(tile, similarity).spanning_links(labels)
            a, b = np.array(list(links), np.int64).reshape(-1, 2).T
            return pa.table({"a": tile["digest"].take(a), "b": tile["digest"].take(b)})

        tile_rows = assignments.select(*_TILE_ASSIGNMENT_COLUMNS).join(
            self._sets, "digest"
        )
        return tile_rows.groupBy("tile").applyInArrow(
            find_tile_links, "a binary, b binary"
        )


def _load_tile(tile: pa.Table, similarity: JaccardThreshold) -> Tile:
    return Tile(
        [
            np.frombuffer(shingles.as_buffer(), np.uint64)
            for shingles in tile["shingles"]
        ],
        [keys.values.to_numpy() for keys in tile["keys"]],
        np.flatnonzero(tile["probes"].to_numpy()),
        np.flatnonzero(tile["is_indexed"].to_numpy()),
        similarity,
    )


def _find_unresolved_sets(labelled: MaterializedTable) -> DataFrame:
    """Return the sets that share ``keys`` across labels, each with its partition (``part``).

    A set's *region* is the most typical pivot among the sets sharing those keys. Each region has
    two partitions: the sets linked to that pivot, which need not be compared with each other, and
    the rest.
    """
    postings = with_columns(labelled.rows, key="explode(keys)").drop("keys")
    buckets = postings.groupBy("key").agg(
        F.expr("min(label) != max(label) AS is_open"), F.expr("min(typical) AS region")
    )
    unresolved_keys = buckets.filter("is_open")
    per_set = (
        salted_join(
            postings, unresolved_keys, ["key"], ["digest"], longest=labelled.count
        )
        .groupBy("digest", "n_shingles", "label")
        .agg(
            F.expr("collect_list(key) AS keys"), F.expr("min(region).digest AS region")
        )
    )
    return with_columns(
        per_set, is_connected="label = region", part="xxhash64(region, label = region)"
    )
