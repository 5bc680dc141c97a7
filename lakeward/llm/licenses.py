"""Detect license statements in documents by aligning them with license templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.llm import arrays, patience
from lakeward.llm.corpus import select_texts
from lakeward.llm.license_templates import TEMPLATES, Template

# Templates are serialized with every task, so cap their combined size.
MAX_TEMPLATE_CHARS = 16 << 20
BATCH_BYTES = 2 << 20

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "n_aligned": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_FINDINGS_SCHEMA = """doc_id bigint, matches array<struct<
    license: string, coverage: double, n_aligned: bigint, start: bigint, end: bigint>>"""


class _Match(NamedTuple):
    license: str
    coverage: float
    n_aligned: int
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.9,
    stretch: float = 1.5,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and its ``coverage``, and all ``matches`` per row.

    Words are runs of letters and digits, with ASCII letters lowercased. A passage matches a
    template if patience alignment covers at least ``min_coverage`` of the template's words and
    the passage is at most ``stretch`` times the template's length. ``matches`` is ranked by most
    aligned words, then highest coverage, earliest position and license name. When matches overlap,
    only the highest ranked is kept. ``start`` and ``end`` are zero-based UTF-8 byte offsets.

    The full text is searched; alignment is skipped only for passages that share too few words to
    match. Null, empty and unmatched texts get a null license, coverage 0 and no matches.
    IDs may be null or duplicated. No shuffle is required.
    """
    if not 0 < min_coverage <= 1 <= stretch:
        raise ValueError("min_coverage must be in (0, 1] and stretch at least 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARS} characters")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(templates, min_coverage, stretch)
        for batch in arrays.iter_blocks(batches, BATCH_BYTES):
            matches = pa.array(scanner.matches(batch["text"]), pa.list_(_MATCH_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    matches_df = select_texts(documents).mapInArrow(scan_partition, _FINDINGS_SCHEMA)
    return matches_df.selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "nvl(get(matches, 0).coverage, 0D) AS coverage",
        "matches",
    )


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], min_coverage: float, stretch: float
    ):
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        words = arrays.split_words(template_texts, arrays.NOT_ALPHANUMERIC)
        self._vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        self._templates = [
            _Aligner(template.license, template_codes, min_coverage, stretch)
            for template, template_codes in zip(
                templates, np.split(codes, words.offsets[1:-1])
            )
            if len(template_codes)
        ]

    def matches(self, batch: pa.Array) -> list[list[_Match]]:
        words = arrays.split_words(batch, arrays.NOT_ALPHANUMERIC)
        codes = arrays.find_indices(self._vocabulary, words.hashes)
        rows = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        postings, counts = np.unique(
            (codes * len(batch) + rows)[codes >= 0], return_counts=True
        )
        posting_offsets = np.searchsorted(
            postings, np.arange(len(self._vocabulary) + 1) * len(batch)
        )
        matches_by_row = [[] for _ in batch]
        for aligner in self._templates:
            lengths = (
                posting_offsets[aligner.distinct + 1]
                - posting_offsets[aligner.distinct]
            )
            posting_indices = arrays.concat_ranges(
                posting_offsets[aligner.distinct], lengths
            )
            clipped_counts = np.minimum(
                counts[posting_indices], np.repeat(aligner.counts, lengths)
            )
            overlap_counts = np.bincount(
                postings[posting_indices] % len(batch), clipped_counts
            )
            for row in np.flatnonzero(overlap_counts >= aligner.needed):
                row_slice = slice(*words.offsets[row : row + 2])
                text_start = words.text_starts[row]
                starts = words.starts[row_slice] - text_start
                ends = words.ends[row_slice] - text_start
                matches_by_row[row] += aligner.matches(codes[row_slice], starts, ends)
        return [_drop_overlapping_matches(matches) for matches in matches_by_row]


class _Aligner:
    """Aligns one template with every text window that contains enough of the template's words."""

    def __init__(
        self, license: str, codes: np.ndarray, min_coverage: float, stretch: float
    ):
        self._license = license
        self._codes = codes.tolist()
        self._bag = Counter(codes.tolist())
        self._longest = math.floor(stretch * len(codes))
        self.distinct, self.counts = np.unique(codes, return_counts=True)
        self.needed = math.ceil(round(min_coverage * len(codes), 9))

    def matches(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[_Match]:
        hits = np.flatnonzero(np.isin(codes, self.distinct))
        window_starts = hits[: len(hits) - self.needed + 1]
        for window_start in window_starts[
            hits[self.needed - 1 :] - window_starts < self._longest
        ]:
            window = codes[window_start : window_start + self._longest].tolist()
            if (Counter(window) & self._bag).total() < self.needed:
                continue
            pairs = patience.align(window, self._codes)
            if len(pairs) >= self.needed:
                span = (
                    starts[window_start + pairs[0][0]],
                    ends[window_start + pairs[-1][0]],
                )
                yield _Match(
                    self._license, len(pairs) / len(self._codes), len(pairs), *span
                )


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    selected = []
    covered = bytearray(max((match.end for match in matches), default=0))
    for match in sorted(
        matches, key=lambda m: (-m.n_aligned, -m.coverage, m.end, -m.start, m)
    ):
        if covered.find(1, match.start, match.end) < 0:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return selected
