"""Token counting, with a per-tokenizer cache to avoid re-encoding the same text."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.folders import Folder
from lakeward.llm import arrays
from lakeward.llm.corpus import Steps, persist_result, select_texts
from lakeward.operators.skew import broadcast_if_small, salted_join

CACHE_SCHEMA = "digest binary, n_tokens bigint"
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece (``.model``) or Hugging Face (``.json``) tokenizer."""

    definition: bytes
    is_json: bool

    @classmethod
    def load(cls, path: str | Path) -> Tokenizer:
        """Read the file on the driver. Executors receive its contents with their tasks."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model file, not {path.name}")
        return cls(path.read_bytes(), path.suffix == ".json")

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and library version, which determine the token counts."""
        library = tokenizers if self.is_json else sentencepiece
        library_version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    def normaliser(self) -> Callable[[str], str]:
        """Return a text normaliser whose equal outputs guarantee equal token counts.

        A ``.json`` tokenizer matches special tokens before normalising, so only identical texts
        are guaranteed the same count. In that case the text is left unchanged.
        """
        if self.is_json:
            return str
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.definition
        ).normalize

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function, with no added special tokens, padding or truncation."""
        if self.is_json:
            tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        return lambda text: len(processor.encode(text))


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each input row.

    The cache has one Parquet directory per tokenizer version, mapping the SHA-256 of a normalised
    text to its token count. One row per uncached digest is encoded, and the new counts are
    appended atomically. Concurrent runs can share a cache.

    Null text is treated as empty. Ids may be null or duplicated. Empty input adds no cache entries.
    """
    spark = documents.sparkSession
    cache_dir = Folder(spark, cache_path) / f"tokenizer={tokenizer.version}"
    texts = select_texts(documents).withColumn("row_hash", F.xxhash64("doc_id", "text"))
    with Steps(spark) as scratch:
        digests = scratch.save(_compute_digests(texts, tokenizer))
        lookup_keys = digests.rows.select("digest", "row_hash")
        # Union plus groupBy acts as a join that also deduplicates both sides before the shuffle.
        lookup_results = scratch.save(
            lookup_keys.unionByName(_read_cache(cache_dir), allowMissingColumns=True)
            .groupBy("digest")
            .agg(
                F.expr("min(row_hash) AS row_hash"), F.expr("max(n_tokens) AS n_tokens")
            )
            .filter("row_hash IS NOT NULL")
        ).rows
        counts = lookup_results.dropna().selectExpr(
            "digest", "n_tokens", "true AS was_cached"
        )
        cache_misses = scratch.save(
            lookup_results.filter("n_tokens IS NULL").select("row_hash")
        )
        if cache_misses.count:
            uncached_texts = texts.join(
                broadcast_if_small(cache_misses), "row_hash", "left_semi"
            )
            new_entries = _append(
                cache_dir, _compute_cache_entries(uncached_texts, tokenizer).distinct()
            )
            counts = counts.unionByName(
                new_entries.withColumn("was_cached", F.lit(False))
            )
        result = salted_join(
            digests.rows, counts, ["digest"], ["doc_id"], longest=digests.count
        )
        return persist_result(
            result.select("doc_id", "n_bytes", "n_tokens", "was_cached")
        ).rows


def _digest(normalised: str) -> bytes:
    return hashlib.sha256(normalised.encode()).digest()


def _compute_digests(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = tokenizer.normaliser()
        for batch in arrays.iter_blocks(batches, BATCH_BYTES):
            digests = [_digest(normalise(text)) for text in batch["text"].to_pylist()]
            yield batch.drop_columns("text").append_column("digest", pa.array(digests))

    with_sizes = df.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return with_sizes.mapInArrow(
        hash_batches, "doc_id bigint, row_hash bigint, n_bytes bigint, digest binary"
    )


def _compute_cache_entries(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalise = tokenizer.normaliser()
        count = tokenizer.counter()
        for batch in arrays.iter_blocks(batches, BATCH_BYTES):
            text_by_digest = {
                _digest(normalise(text)): text for text in batch["text"].to_pylist()
            }
            counts = [count(text) for text in text_by_digest.values()]
            yield pa.record_batch({"digest": list(text_by_digest), "n_tokens": counts})

    return df.select("text").mapInArrow(encode_batches, CACHE_SCHEMA)


def _read_cache(cache_dir: Folder) -> DataFrame:
    cache_dir.create()
    return cache_dir.spark.read.schema(CACHE_SCHEMA).parquet(
        cache_dir.path, recursiveFileLookup=True
    )


def _append(cache_dir: Folder, entries: DataFrame) -> DataFrame:
    part_dir = cache_dir.publish_once(
        uuid.uuid4().hex, lambda staging_dir: entries.write.parquet(staging_dir.path)
    )
    return cache_dir.spark.read.schema(CACHE_SCHEMA).parquet(part_dir.path)
