"""Predefined corpus pipelines, each taking a Spark session and the corpus folder.

The folder contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` Parquet tables.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.folders import create_shared_folder
from lakeward.llm import decontamination, jaccard, licenses, pitman_yor
from lakeward.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from lakeward.llm.language import identify_languages, train_language_model
from lakeward.llm.neighbours import nearest_neighbours
from lakeward.llm.quality import classify_quality
from lakeward.llm.sharding import assign_shards
from lakeward.llm.token_counts import Tokenizer, count_tokens
from lakeward.operators.frames import with_columns

CONTEXT_TOKENS = 4096

# DuckDB reference queries that read the same tables and reproduce the plans of the same name.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, coalesce(text, '') AS text FROM documents
    UNION ALL SELECT item_id, true, coalesce(text, '') FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width,
        unnest([words[i : i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([words[i : i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)])
            AS run
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS word
    FROM runs JOIN windows USING (width, run)
)
SELECT id AS doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id
"""
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i : i + 3] FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS run
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (run) GROUP BY 1, 2
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
), degrees AS (
    SELECT one AS doc_id, count(*) AS degree FROM links WHERE one != other GROUP BY 1
)
SELECT doc_id, n_shingles, min(reached) AS component_id, coalesce(any_value(degree), 0) AS n_links
FROM sizes JOIN reach USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY 1, 2
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, with the coverage and byte offsets of the best match."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "license",
        "coverage",
        "get(matches, 0).start AS start_byte",
        "get(matches, 0).end AS end_byte",
        "size(matches) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a Pitman-Yor model trained on 6/7 of the corpus."""
    return pitman_yor.score_documents(
        read_table(spark, folder, "documents"), ~_is_held_out(7)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep/drop decision, training on trusted documents."""
    documents = read_table(spark, folder, "documents")
    return classify_quality(documents, read_trusted_ids(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Partition documents by language, source and length into 16 shards of nearly equal byte size.

    ``law`` names the balancing metric. Byte-balanced sharding has no stable way to add a shard,
    so ``grown_shard`` is null.
    """
    documents = read_table(spark, folder, "documents")
    sharded_df = assign_shards(documents, ["lang", "source", "n_chars"], shards=16)
    annotated_df = with_columns(sharded_df, law="'bytes'", grown_shard="int(NULL)")
    return annotated_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document using a fresh cache, and flag documents over the context limit."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"),
        Tokenizer.load(tokenizer_file("piece_bpe_32k.model")),
        create_shared_folder(spark, "token-counts").path,
    )
    over_limit_expr = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts_df.selectExpr("doc_id", "n_bytes", "n_tokens", over_limit_expr)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.filter(~_is_held_out(4)))
    return identify_languages(documents, model, _is_held_out(4).alias("held_out"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.85 on four-word shingles."""
    documents = read_table(spark, folder, "documents")
    return jaccard.cluster_near_duplicates(
        documents, shingle_words=4, threshold=0.85, count_links=True
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and of the decoded bytes."""
    bpe = ByteBpe.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded_df = encode_texts(read_table(spark, folder, "documents"), bpe, packed=True)
    digests = {
        "ids_sha256": "sha2(token_ids, 256)",
        "decoded_sha256": "sha2(decoded, 256)",
    }
    return with_columns(decode_tokens(encoded_df, bpe), **digests).select(
        "doc_id", "n_tokens", *digests
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of each embedding whose ID is a multiple of 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def _is_held_out(n_folds: int) -> Column:
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {n_folds} = 2")
