"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, regardless of name. Texts are evaluated in full,
without truncation, and empty DataFrames pass through. Null and empty texts are dropped by the
language or quality stage; later stages retain them and produce no tokens for them. Rows with a null
ID cannot be rejected, and near-duplicate removal keeps one copy of each exact duplicate row.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lakeward import build_session
from lakeward.llm.byte_bpe import ByteBpe, encode_texts
from lakeward.llm.corpus import Steps, persist_result, exclude_documents
from lakeward.llm.decontamination import decontaminate
from lakeward.llm.jaccard import drop_near_duplicates
from lakeward.llm.language import train_language_model, filter_and_label_languages
from lakeward.llm.plans import read_table, tokenizer_file, read_trusted_ids
from lakeward.llm.quality import classify_quality


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or low language confidence; correct ``lang`` on the rest."""
    return filter_and_label_languages(docs, train_language_model(docs), min_score=0.9)


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop perplexity outliers relative to trusted documents in the same language."""
    quality_df = classify_quality(docs, read_trusted_ids(spark, sf_dir))
    return exclude_documents(docs, quality_df.filter("NOT keep"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return persist_result(
        encode_texts(docs, ByteBpe.load(tokenizer_file("byte_bpe_50k.tiktoken")))
    ).rows


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_classifier", keep_good_prose),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Steps(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir)).rows
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
