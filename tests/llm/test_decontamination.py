import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from lakeward.llm.suffix_arrays import sort_suffixes
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    plain_words,
    generate_text,
    with_edge_case_rows,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def random_text(rng, word_limit):
    return "".join(rng.choices(["a ", "A, ", "b-", "é "], k=rng.randrange(word_limit)))


def reference_overlap(text, items, ngram_size):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        width = min(ngram_size, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert list(sort_suffixes(np.array(tokens), len(tokens))) == expected


@pytest.mark.parametrize(
    "page_bytes", [1 << 20, 600], ids=["one page", "several pages"]
)
def test_contamination_matches_brute_force_scan(spark, page_bytes):
    rng = random.Random(2)
    items = [(n, "b é " * 3 + random_text(rng, 12)) for n in range(12)]
    items += [
        (20, "a b a b a b a"),
        (21, "é é é"),
        (None, "WORD"),
        (22, None),
        (23, "?!"),
    ]
    items.append(items[3])
    rows = with_edge_case_rows([random_text(rng, 60) for _ in range(150)])
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), 5, page_bytes
    )
    assert_same_rows(
        result_df.drop("spans"), [(i, *reference_overlap(t, items, 5)) for i, t in rows]
    )


def test_paging_avoids_driver_collection_and_extra_spark_jobs(
    spark, monkeypatch, jobs_so_far
):
    items = [(n, generate_text(n, 20)) for n in range(12)]
    docs_df = make_documents_df(spark, items)
    job_counts = []
    monkeypatch.setattr(
        type(docs_df), "toLocalIterator", lambda *_: pytest.fail("items collected")
    )
    for page_bytes in (1 << 20, 1):
        jobs_before = jobs_so_far()
        result_df = find_contamination(
            docs_df, make_benchmark_df(spark, items), page_bytes=page_bytes
        )
        job_counts.append(jobs_so_far() - jobs_before)
        assert_same_rows(
            result_df.select("doc_id", "item_ids"), [(n, [str(n)]) for n, _ in items]
        )
    assert job_counts[0] == job_counts[1]


def test_longest_matches_returns_correct_lengths_and_offsets(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 50) for _ in range(30)]
    items = [
        (n, f"{random_text(rng, 15)} unseen {random_text(rng, 9)}") for n in range(8)
    ]
    corpus = list(map(plain_words, texts))
    suffixes = [words[start:] for words in corpus for start in range(len(words))]
    expected = {
        (str(item_id), start): max(
            len(commonprefix([words[start:], suffix])) for suffix in suffixes
        )
        for item_id, text in items
        for words in [plain_words(text)]
        for start in range(len(words))
        if words[start] != "unseen"
    }
    matches = collect_rows(
        longest_matches(
            make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
        )
    )
    assert {
        (item_id, start): length for item_id, start, length, *_ in matches
    } == expected
    for item_id, start, length, doc_id, doc_start in matches:
        matched_words = plain_words(items[int(item_id)][1])[start : start + length]
        assert corpus[doc_id][doc_start : doc_start + length] == matched_words


def test_removes_contaminated_documents_without_matching_across_boundaries(spark):
    item_words = generate_text(5, 30).split()
    texts = [
        f"one two {' '.join(item_words[4:14]).upper()}!",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item_words))])
    assert find_contamination(docs_df, benchmark_df).filter(
        "doc_id = 0"
    ).first().spans == [(2, 12)]
    assert_same_rows(
        decontaminate(docs_df, benchmark_df), collect_rows(docs_df.filter("doc_id > 0"))
    )


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(result_df) == [(1, 2, 0, [], [], False)]
