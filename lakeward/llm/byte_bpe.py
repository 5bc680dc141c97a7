"""Byte-level BPE tokenization from a file of token ranks, backed by SentencePiece.

A SentencePiece BPE model merges the lowest-ranked adjacent pair when its pieces are scored by
negative rank. The vocabulary is therefore serialised as such a model, with each byte mapped to one
character and normalisation disabled. No training is involved.
"""

from __future__ import annotations

import base64
import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from lakeward.llm import arrays
from lakeward.llm.corpus import select_texts

# Standard pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 1 << 20

# Map byte b to the letter U+0100 + b. None of these is whitespace or special to SentencePiece.
_TO_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {letter: byte for byte, letter in _TO_LETTERS.items()}
# A noncharacter, so no Unicode version will ever classify it as a letter or digit.
_UNASSIGNED = "\uffff"

# Field numbers and enum values from sentencepiece_model.proto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """A serialised SentencePiece ``model``, the token id of each piece, and the split pattern."""

    model: bytes
    ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        tokens = sorted(filter(None, ranks), key=ranks.get)
        pieces = [
            _encode_protobuf_field(_PIECE, _bytes_to_letters(token).encode())
            + _encode_protobuf_field(_SCORE, -float(ranks[token]))
            for token in tokens
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
            _encode_protobuf_field(flag, 0) for flag in disabled_flags
        )
        model = (
            b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
            + _encode_protobuf_field(
                _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
            )
            + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec)
        )
        return cls(model, np.array([ranks[token] for token in tokens], "<i4"), pattern)


def encode_texts(documents: DataFrame, bpe: ByteBpe, packed: bool = False) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a buffer of little-endian 32-bit integers that
    training jobs can memory-map. Each distinct pre-token is encoded independently, once per batch.
    There are no special tokens. Null or empty text produces no tokens. Document ids may be null or
    duplicated.
    """
    bpe_broadcast = documents.sparkSession.sparkContext.broadcast(
        (bpe.model, bpe.ranks, bpe.pattern)
    )
    unsupported_chars = _get_unsupported_characters()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ranks, pattern = bpe_broadcast.value
        processor = SentencePieceProcessor(model_proto=model)
        splitter = regex.compile(pattern)
        for batch in arrays.iter_blocks(batches, BATCH_BYTES):
            doc_pre_tokens = [
                pa.array(tokens, pa.string())
                for tokens in _pre_tokenize(batch["text"], splitter, unsupported_chars)
            ]
            pre_tokens = pa.concat_arrays(doc_pre_tokens).dictionary_encode()
            piece_ids = _apply_merges(processor, pre_tokens.dictionary).take(
                pre_tokens.indices
            )
            token_ids = ranks[piece_ids.values.to_numpy()]
            offsets = piece_ids.offsets.to_numpy()[
                arrays.lengths_to_offsets(list(map(len, doc_pre_tokens)))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "token_ids": (
                        arrays.to_binary_array(token_ids, 4 * offsets)
                        if packed
                        else pa.ListArray.from_arrays(offsets, token_ids)
                    ),
                }
            )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return select_texts(documents).mapInArrow(encode_partition, schema)


def decode_tokens(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` (array or packed), adding or replacing the ``decoded`` column.

    The column is binary because a slice of a text's token ids may end mid-character. Null
    ``token_ids`` decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD.
    """
    bpe_broadcast = encoded.sparkSession.sparkContext.broadcast((bpe.model, bpe.ranks))
    is_packed = isinstance(encoded.schema["token_ids"].dataType, BinaryType)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ranks = bpe_broadcast.value
        pieces = SentencePieceProcessor(model_proto=model).id_to_piece(
            list(range(len(ranks)))
        )
        tokens = [piece.translate(_TO_BYTES).encode("latin-1") for piece in pieces]
        tokens = pa.array([*tokens, "�".encode()])
        for batch in batches:
            if is_packed:
                data, offsets = arrays.to_bytes_and_offsets(
                    batch["token_ids"].fill_null(b"")
                )
                token_ids = np.frombuffer(data, "<i4")
                offsets = offsets // 4
            else:
                token_ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
                offsets = arrays.lengths_to_offsets(
                    batch["token_ids"].value_lengths().fill_null(0)
                )
            data, byte_offsets = arrays.to_bytes_and_offsets(
                tokens.take(arrays.find_indices(ranks, token_ids) % len(tokens))
            )
            yield batch.append_column(
                "decoded", arrays.to_binary_array(data, byte_offsets[offsets])
            )

    df = encoded.drop("decoded")
    return df.mapInArrow(
        decode_partition, StructType([*df.schema, StructField("decoded", BinaryType())])
    )


@cache
def _get_unsupported_characters() -> str:
    """Return letters and digits recognised by ``regex`` but not yet by the tokenizer libraries."""
    word_pattern = r"[\p{L}\p{N}]+"
    alphanumerics = "".join(
        regex.findall(word_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return tokenizers.normalizers.Replace(
        tokenizers.Regex(word_pattern), ""
    ).normalize_str(alphanumerics)


def _pre_tokenize(
    texts: pa.Array, splitter: regex.Pattern, unsupported_chars: str
) -> Iterator[list[str]]:
    """Yield each text's pre-tokens, treating ``unsupported_chars`` as unassigned code points."""
    has_unsupported = pc.match_substring_regex(
        texts, f"[{_UNASSIGNED}{unsupported_chars}]"
    )
    mask_table = (
        str.maketrans(unsupported_chars, _UNASSIGNED * len(unsupported_chars))
        if has_unsupported.true_count
        else {}
    )
    for text, needs_masking in zip(texts.to_pylist(), has_unsupported.to_pylist()):
        if needs_masking:
            yield [
                text[slice(*match.span())]
                for match in splitter.finditer(text.translate(mask_table))
            ]
        else:
            yield splitter.findall(text)


def _apply_merges(
    processor: SentencePieceProcessor, pre_tokens: pa.Array
) -> pa.ListArray:
    """Return the piece ids of each pre-token.

    A pre-token that is in the vocabulary is never split, even if no merge sequence produces it.
    """
    mapped_tokens = [
        _bytes_to_letters(token) for token in pre_tokens.cast(pa.binary()).to_pylist()
    ]
    unk_id = processor.unk_id()
    vocab_ids = processor.piece_to_id(mapped_tokens)
    oov_tokens = [
        token for token, piece_id in zip(mapped_tokens, vocab_ids) if piece_id == unk_id
    ]
    merged_ids = iter(processor.encode(oov_tokens, num_threads=1))
    piece_ids = [
        next(merged_ids) if piece_id == unk_id else [piece_id] for piece_id in vocab_ids
    ]
    return pa.array(piece_ids, pa.list_(pa.int32()))


def _bytes_to_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
