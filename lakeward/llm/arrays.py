"""Texts as Arrow batches and words as numpy arrays, for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# The text that a task works on at once. Its memory follows this, or the longest single text.
BLOCK_BYTES, PIECE_BYTES = 7 << 20, 1 << 19
# What a row counts besides its text, so that a run of empty texts is bounded too.
ROW_BYTES = 64
# The intermediate arrays of so many words stay in the processor's cache.
HASH_BATCH_SIZE = 1 << 14

# The bytes that separate words.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Words(NamedTuple):
    """The words of several texts in a row. Text i has those from ``offsets[i]`` to the next.

    ``starts`` and ``ends`` point into ``data``, where text i begins at ``text_starts[i]``.
    Words count as equal when their 64-bit ``hashes`` are.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows, so that each batch ends with the ``text`` that fills it."""
    release_memory()
    yield from _rebatch(batches, block_bytes)
    release_memory()


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """A block's texts a few at a time, for work that needs many times their size."""
    return (
        piece["text"]
        for piece in _rebatch([pa.record_batch({"text": texts})], PIECE_BYTES)
    )


def release_memory() -> None:
    """Arrow and numpy each keep what they free, and a worker serves many kinds of task in turn."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _rebatch(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    held, room = [], block_bytes
    for batch in batches:
        filled = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(np.searchsorted(filled, filled[start] + room), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= filled[stop] - filled[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.concat_batches(held)


def split_words(texts: pa.Array, separators: bytes, fold_case: bool = True) -> Words:
    """Cut texts at the ASCII ``separators``. ``fold_case`` lowers A to Z and nothing else."""
    data, bounds = to_bytes_and_offsets(texts)
    if fold_case:
        data = data.lower()
    inside = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    hashes = _hash_slices(data, starts, ends)
    offsets = np.searchsorted(starts, bounds)
    return Words(
        hashes, offsets, starts, ends, np.frombuffer(data, np.uint8), bounds[:-1]
    )


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash eight bytes at a time, each with its distance from the end, and add those up."""
    eight_bytes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), HASH_BATCH_SIZE):
        some = slice(first, first + HASH_BATCH_SIZE)
        chunks = (ends[some] - starts[some] + 7) >> 3
        places = concat_ranges(starts[some], chunks, 8)
        remaining = (np.repeat(ends[some], chunks) - places).view(np.uint64)
        values = eight_bytes[places] << (64 - 8 * np.minimum(remaining, 8))
        hashes[some] = mix64(
            sums(mix64(mix64(values) + remaining), lengths_to_offsets(chunks))
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of word sequences after one more word each."""
    return mix64(sequences * 0x9E3779B97F4A7C15 + words)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """``lengths[i]`` numbers counted from each ``starts[i]``, all in a row."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; an empty run gives 0."""
    filled = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(filled), values[:0].sum().dtype)
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``np.unique`` with the inverse, in half the memory."""
    order = np.argsort(values)
    is_first = run_starts(values[order])
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return values[order[is_first]], places


def find_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value among the distinct ``known`` ones, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[bytes, np.ndarray]:
    """The bytes of non-null strings or binaries in a row, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return b"", lengths_to_offsets([])
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``contents``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """One row at a time without copying, for tables in which a row is a whole block."""
    for batch in batches:
        for row in batch.to_struct_array():
            release_memory()
            yield row


def first_row(table: pa.Table) -> pa.StructScalar:
    return next(iter_rows(table.to_batches()))


def to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def pack(values: np.ndarray) -> bytes:
    """Compress integers, with the bytes of equal significance side by side."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).ravel().view(dtype)
