"""Tests for the built-in plans and the pipeline on the sample corpus."""

import hashlib
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakeward.llm import plans
from tests.helpers import assert_same_rows, data_folder, collect_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_neighbours import recall
from tests.llm.test_tokens import library_counter, library_encoder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def corpus(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.benchmark_overlap, plans.BENCHMARK_OVERLAP_SQL),
        (plans.near_duplicate_classes, plans.NEAR_DUPLICATE_CLASSES_SQL),
    ],
    ids=["benchmark_overlap", "near_duplicate_classes"],
)
def test_plan_matches_reference_sql(spark, folder, plan, statement):
    assert_same_rows(plan(spark, folder), run_sql(statement, folder))


def test_near_duplicate_classes_include_link_counts(spark, tmp_path):
    words = [f"w{n}" for n in range(120)]
    texts = [" ".join(words[start : start + 100]) for start in (0, 0, 6, 12)] + [
        "alone",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    classes_df = plans.near_duplicate_classes(spark, str(tmp_path))
    assert_same_rows(
        classes_df.select("doc_id", "n_links"), enumerate([2, 2, 3, 1, 0, 0])
    )


def test_detects_documents_with_license_statements(spark, folder, corpus):
    licensed_ids = {
        row.doc_id
        for row in plans.license_findings(spark, folder).collect()
        if row.license
    }
    phrases = (" under the ", " under CC ", "All rights reserved")
    assert licensed_ids == {
        i
        for i, row in corpus.items()
        if any(phrase in row["text"] for phrase in phrases)
    }


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, folder, corpus
):
    held_out = plans.language_model_scores(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in corpus if zlib.crc32(b"%d" % i) % 7 == 2
    }
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8


def test_quality_verdicts_match_held_out_labels(spark, folder, tmp_path):
    labels = pq.read_table(f"{folder}/labels.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    keep_by_id = dict(
        collect_rows(
            plans.quality_verdicts(spark, str(tmp_path)).select("doc_id", "keep")
        )
    )
    held_out = labels[1::2].to_pylist()
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if row["quality"] == 1])
        > 0.98
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if row["quality"] == 0])
        < 0.1
    )


def test_shards_are_balanced(spark, folder):
    assignments = plans.document_shards(spark, folder).collect()
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(s - sizes.total() / 16) <= max(r.size for r in assignments)
        for s in sizes.values()
    )


def test_tokenization_matches_reference_libraries(spark, folder, corpus):
    count_tokens = library_counter("piece_bpe_32k.model")
    encode = library_encoder("byte_bpe_50k.tiktoken")
    counts, digests = [], []
    for doc_id, row in corpus.items():
        text_bytes = row["text"].encode()
        num_pieces = count_tokens(row["text"])
        token_ids = encode(row["text"])
        counts.append((doc_id, len(text_bytes), num_pieces, num_pieces > 4096))
        contents = struct.pack(f"<{len(token_ids)}I", *token_ids), text_bytes
        digests.append(
            (doc_id, len(token_ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_same_rows(plans.document_token_counts(spark, folder), counts)
    assert_same_rows(plans.token_round_trip(spark, folder), digests)


def test_identifies_language_of_held_out_documents(spark, folder, corpus):
    held_out = plans.language_predictions(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in corpus if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == corpus[row.doc_id]["lang"] for row in held_out])
        > 0.98
    )


def test_embedding_recall(spark, folder):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    neighbours = sorted(collect_rows(plans.embedding_neighbours(spark, folder)))
    assert recall(neighbours, np.array(embeddings["embedding"].to_pylist()), 20) >= 0.95


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    texts = dict(enumerate(generate_text(seed, 200) for seed in range(60)))
    benchmark_text = generate_text(500, 25)
    bad_docs_by_stage = [
        {100: "12 34 56", 101: None, 102: ""},
        {
            110: "!! ".join(generate_text(70, 200).split()).upper(),
            111: EDGE_CASE_TEXTS[-1].replace("b", "#"),
        },
        {120: texts[3], 121: f"{texts[4]} {generate_text(71, 6)}"},
        {130: f"{generate_text(72, 100)} {benchmark_text} {generate_text(73, 100)}"},
        {},
    ]
    texts[None] = generate_text(74, 30_000)
    rows = [
        *texts.items(),
        (0, texts[0]),
        *(row for bad_docs in bad_docs_by_stage for row in bad_docs.items()),
    ]
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = {"doc_id": range(45), "quality": [1] * 45, "toxic": [0] * 45}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    removed_ids_by_stage = []

    def track_removals(stage):
        def run_stage(session, input_df, folder):
            assert input_df.columns == docs_df.columns
            output_df = stage(session, input_df, folder)
            removed_df = input_df.select("doc_id").subtract(output_df.select("doc_id"))
            removed_ids_by_stage.append({row.doc_id for row in removed_df.collect()})
            return output_df

        return run_stage

    stages = [(name, track_removals(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encode = library_encoder("byte_bpe_50k.tiktoken")
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).drop("n_tokens"),
        [(doc_id, encode(text)) for doc_id, text in texts.items()],
    )
    assert removed_ids_by_stage == list(map(set, bad_docs_by_stage))


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
