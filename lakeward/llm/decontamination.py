"""Detect benchmark text in a training corpus and remove the contaminated documents.

Each task builds suffix arrays over its own documents, one shard at a time, and searches them for
every suffix of every benchmark item. The corpus is never shuffled. The benchmark is written to
shared storage, from which tasks read it with Arrow in fixed-size pages. The corpus is therefore
read once and each suffix array is built once, regardless of the number of pages.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.llm.arrays import Words
from lakeward.llm.corpus import Steps, persist_result, select_texts, exclude_documents
from lakeward.llm.suffix_arrays import SuffixMatches, SuffixArray
from lakeward.operators.frames import with_columns

PAGE_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
ITEM_BATCH_SIZE = 512

_WORD = r"[0-9A-Za-z\P{ASCII}]+"
_HITS_SCHEMA = """doc_id bigint, text_hash bigint, n_words bigint, page bigint,
    spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"""
_LONGEST_MATCH_SCHEMA = (
    "item_id string, item_start bigint, length bigint, doc_id bigint, doc_start bigint"
)
_COVERED_WORDS = """aggregate(
    spans,
    named_struct('reached', 0L, 'covered', 0L),
    (so_far, span) -> named_struct(
        'reached', greatest(so_far.reached, span.end),
        'covered', so_far.covered + greatest(span.end - greatest(span.start, so_far.reached), 0L)),
    so_far -> so_far.covered)"""


class _PageSearch(NamedTuple):
    """Search results for one benchmark page in one shard. ``items`` maps suffixes to items."""

    shard: pa.RecordBatch
    words: Words
    index: SuffixArray
    page: int
    item_ids: pa.Array
    items: np.ndarray
    item_starts: np.ndarray
    windows: np.ndarray
    found: SuffixMatches


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Find every n-gram of ``window`` words that a document shares with a ``benchmark`` item.

    A non-empty item (``item_id``, ``text``) shorter than ``window`` is treated as one n-gram. Each
    input row, including duplicates, produces ``doc_id``, ``n_words``, ``n_hit`` (the number of
    words covered by any match), the matched ``spans`` as zero-based word offsets, the sorted
    distinct ``item_ids`` as strings, and ``contaminated``. Spans from different pages may overlap.

    Null text has no words. Items with a null id still match but are omitted from ``item_ids``. An
    empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_texts(documents, F.xxhash64("text").alias("text_hash"))
    with Steps(documents.sparkSession) as scratch:
        page_hits = _search_shards(
            texts, benchmark, window, page_bytes, _collect_hits, _HITS_SCHEMA, scratch
        )
        union_template = "array_sort(array_distinct(array_compact(flatten(collect_set({0}))))) AS {0}"
        per_text = page_hits.groupBy("doc_id", "text_hash", "n_words")
        merged = per_text.agg(
            F.expr("count_if(page = 0) AS copies"),
            F.expr(union_template.format("spans")),
            F.expr(union_template.format("item_ids")),
        )
        exploded = with_columns(
            merged, n_hit=_COVERED_WORDS, copy="explode(sequence(1, copies))"
        )
        columns = (
            "doc_id",
            "n_words",
            "n_hit",
            "spans",
            "item_ids",
            "n_hit > 0 AS contaminated",
        )
        return persist_result(exploded.selectExpr(*columns)).rows


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns."""
    contamination = find_contamination(documents, benchmark, window)
    return exclude_documents(documents, contamination.filter("contaminated"))


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Find the longest exact corpus match, if any, for each suffix of each benchmark item.

    Returns ``item_id``, the suffix's ``item_start``, the match ``length`` in words, and the
    ``doc_id`` and ``doc_start`` of one occurrence. Ties are broken arbitrarily.
    """
    with Steps(documents.sparkSession) as scratch:
        shard_matches = _search_shards(
            select_texts(documents),
            benchmark,
            1,
            page_bytes,
            _longest,
            _LONGEST_MATCH_SCHEMA,
            scratch,
        )
        longest_expr = F.expr("max(struct(length, doc_id, doc_start)) AS best")
        longest_per_suffix = shard_matches.groupBy("item_id", "item_start").agg(
            longest_expr
        )
        return persist_result(
            longest_per_suffix.select("item_id", "item_start", "best.*")
        ).rows


def _search_shards(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    page_bytes: int,
    build_result: Callable[[_PageSearch], pa.RecordBatch],
    schema: str,
    scratch: Steps,
) -> DataFrame:
    """Search every corpus shard for every benchmark page, and materialize the results."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "CAST(item_id AS STRING) AS item_id", "make_valid_utf8(text) AS text"
    )
    materialized = scratch.save(
        items, depth=f"greatest(max(regexp_count(text, r'{_WORD}')), 1)"
    )
    files = sorted(materialized.rows.inputFiles())
    max_item_words = materialized.figures["depth"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A single-page benchmark is cached per task; a larger one is re-read for each shard.
        if len(cached_pages := list(islice(_iter_pages(files, page_bytes), 2))) > 1:
            cached_pages = None
        for shard in arrays.iter_blocks(batches, SHARD_BYTES):
            words = arrays.split_words(shard["text"], arrays.NOT_ALPHANUMERIC)
            index = SuffixArray(words, max_item_words)
            for page, (item_ids, item_words) in enumerate(
                cached_pages or _iter_pages(files, page_bytes)
            ):
                lengths = np.diff(item_words.offsets)
                item_indices = np.repeat(np.arange(len(lengths)), lengths)
                starts = np.arange(len(item_indices)) - item_words.offsets[item_indices]
                window_sizes = np.minimum(lengths, window)[item_indices]
                matches = index.search(item_words, window_sizes)
                suffix_fields = item_indices, starts, window_sizes, matches
                yield build_result(
                    _PageSearch(shard, words, index, page, item_ids, *suffix_fields)
                )

    return scratch.save(documents.mapInArrow(search_partition, schema)).rows


def _iter_pages(files: list[str], page_bytes: int) -> Iterator[tuple[pa.Array, Words]]:
    """Yield the item ids and words of each benchmark page.

    A page ends with the item that reaches ``page_bytes``. An empty benchmark yields one empty page.
    """
    page = None
    for page in arrays.iter_blocks(_read_item_batches(files), page_bytes):
        yield page["item_id"], arrays.split_words(page["text"], arrays.NOT_ALPHANUMERIC)
    if page is None:
        empty = pa.array([], pa.string())
        yield empty, arrays.split_words(empty, arrays.NOT_ALPHANUMERIC)


def _read_item_batches(files: list[str]) -> Iterator[pa.RecordBatch]:
    for uri in files:
        filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with filesystem.open_input_file(path) as source:
            parquet_file = pq.ParquetFile(source, buffer_size=arrays.PIECE_BYTES)
            yield from parquet_file.iter_batches(ITEM_BATCH_SIZE, use_threads=False)


def _collect_hits(search: _PageSearch) -> pa.RecordBatch:
    """Return each document's matched spans and item ids, locating each distinct n-gram once."""
    matches = search.found
    offsets = search.words.offsets
    match_ranges = np.stack(
        [matches.low, matches.high, search.windows, search.items], axis=1
    )
    low, high, lengths, item_indices = np.unique(
        match_ranges[matches.low < matches.high], axis=0
    ).T

    # Pad each document by one position, so that spans in adjacent documents do not merge.
    padded_offsets = offsets + np.arange(len(offsets))
    match_ends = np.zeros(padded_offsets[-1], np.int64)
    doc_item_keys = [np.zeros(0, np.int64)]
    group_starts = np.flatnonzero(arrays.run_starts(low) | arrays.run_starts(lengths))
    for group_start, group_items in zip(
        group_starts, np.split(item_indices, group_starts[1:])
    ):
        doc_indices, starts = search.index.locate(
            np.arange(low[group_start], high[group_start])
        )
        positions = padded_offsets[doc_indices] + starts
        match_ends[positions] = np.maximum(
            match_ends[positions], positions + lengths[group_start]
        )
        doc_item_keys.append(
            np.add.outer(
                np.unique(doc_indices) * len(search.item_ids), group_items
            ).ravel()
        )

    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    doc_starts = padded_offsets[np.searchsorted(padded_offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    doc_indices, item_indices = np.divmod(
        np.unique(np.concatenate(doc_item_keys)), max(len(search.item_ids), 1)
    )
    item_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    return pa.record_batch(
        {
            "doc_id": search.shard["doc_id"],
            "text_hash": search.shard["text_hash"],
            "n_words": np.diff(offsets),
            "page": np.full(len(search.shard), search.page),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, padded_offsets), spans
            ),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, search.item_ids.take(item_indices)
            ),
        }
    )


def _longest(search: _PageSearch) -> pa.RecordBatch:
    matched = np.flatnonzero(search.found.longest)
    doc_indices, starts = search.index.locate(search.found.rank[matched])
    return pa.record_batch(
        {
            "item_id": search.item_ids.take(search.items[matched]),
            "item_start": search.item_starts[matched],
            "length": search.found.longest[matched],
            "doc_id": search.shard["doc_id"].take(doc_indices),
            "doc_start": starts,
        }
    )
