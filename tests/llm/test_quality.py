import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm import kneser_ney, sharded
from lakeward.llm.corpus import Steps, select_texts
from lakeward.llm.quality import HOLDOUT_MODULUS, classify_quality
from lakeward.operators.skew import SLICE_ROWS_SETTING
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)


class ReferenceKneserNey:
    """Recursive reference implementation of modified Kneser-Ney using count dictionaries."""

    def __init__(self, ngrams, outcomes):
        self.outcomes = outcomes
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngrams)
        for order in range(len(ngrams[0]), 0, -1):
            counts_of_counts = [list(counts.values()).count(n) for n in range(1, 5)]
            self.discounts[order] = (
                0,
                *kneser_ney.modified_discounts(*counts_of_counts),
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        backoff_prob = self.chance(ngram[1:]) if ngram[1:] else 1 / self.outcomes
        if not (next_token_counts := self.following.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_token_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_token_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_token_counts.values()
        )


def test_discounts_match_published_formula():
    assert kneser_ney.modified_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.modified_discounts(5, 0, 0, 0) == kneser_ney.FALLBACK_DISCOUNTS


def test_word_repetition_limit_applies_per_document():
    encoder = kneser_ney.NgramEncoder(np.zeros(0, np.uint64), 2)
    max_run = "so " * kneser_ney.MAX_RUN_LENGTH
    assert kneser_ney.STUCK not in encoder.encode(
        pa.array([max_run, "", max_run, f"{max_run}no {max_run}", ""])
    )
    assert (
        encoder.encode(pa.array([f"{max_run}so so no"]))
        .tolist()
        .count(kneser_ney.STUCK)
        == 2
    )


def test_perplexities_match_reference_model(spark, monkeypatch, setting):
    setting(SLICE_ROWS_SETTING, 20)
    monkeypatch.setattr(sharded, "KEYS_PER_SHARD", 10_000)
    training_texts = [generate_text(seed, 150) for seed in range(40)]
    rows = with_edge_case_rows(
        [
            training_texts[0],
            *(generate_text(seed, seed - 98) for seed in range(99, 120)),
        ]
    )
    with Steps(spark) as scratch:
        model = kneser_ney.train(
            make_documents_df(spark, enumerate(training_texts)), 3, scratch
        )
        scores = kneser_ney.compute_perplexities(
            select_texts(make_documents_df(spark, rows)), model, scratch
        ).collect()

    def extract_ngrams(text):
        token_ids = [
            kneser_ney.BEGIN,
            *model.coder.encode(pa.array([text or ""])).tolist(),
        ]
        return list(zip(token_ids, token_ids[1:], token_ids[2:]))

    reference = ReferenceKneserNey(
        sum(map(extract_ngrams, training_texts), []), model.coder.outcomes
    )
    context = extract_ngrams(training_texts[0])[5][:2]
    outcomes = range(kneser_ney.END, kneser_ney.END + model.coder.outcomes)
    assert sum(
        reference.chance((*context, token_id)) for token_id in outcomes
    ) == pytest.approx(1)
    assert len(scores) == len(rows)
    for doc_id, *_, n_tokens, perplexity in scores:
        ngram_counts = Counter(extract_ngrams(dict(rows)[doc_id]))
        neg_log_likelihood = -sum(
            count * math.log(reference.chance(ngram))
            for ngram, count in ngram_counts.items()
        )
        assert n_tokens == len(spaced_words(dict(rows)[doc_id])) + 1
        assert perplexity == pytest.approx(
            math.exp(neg_log_likelihood / n_tokens), rel=1e-3
        )


def test_batched_lookup_matches_single_pass_scores(spark, monkeypatch):
    block_counts = []

    def spy_look_up(requests_df, *args):
        block_counts.append(requests_df.select("block").distinct().count())
        return sharded.look_up(requests_df, *args)

    monkeypatch.setattr(kneser_ney, "look_up", spy_look_up)
    corpus_df = select_texts(
        make_documents_df(spark, [(n, generate_text(n, 60)) for n in range(200)])
    ).repartition(24)
    with Steps(spark) as scratch:
        model = kneser_ney.train(
            make_documents_df(spark, [(0, generate_text(0, 300))]), 2, scratch
        )
        batched_scores = kneser_ney.compute_perplexities(
            corpus_df, model, scratch
        ).collect()
        assert (
            len(batched_scores) == 200
            and sum(block_counts) == 24
            and max(block_counts) <= 12
        )
        monkeypatch.setattr(kneser_ney, "MOST_TURNS", 1)
        assert_same_rows(
            kneser_ney.compute_perplexities(corpus_df, model, scratch), batched_scores
        )


def test_keeps_unseen_prose_and_rejects_junk_with_per_language_bounds(spark):
    alphabets = {"en": "etaonsh", "de": "ügkzwier"}
    rows = [
        (lang, generate_text(n, 200, alphabets[lang]))
        for n in range(60)
        for lang in alphabets
    ]
    rows += [(None, generate_text(77, 200)), ("rare", generate_text(78, 200))]
    rows += [("en", generate_text(79, 2) + " 2024")]
    num_valid = len(rows)
    words = generate_text(80, 200).split()
    junk = ["!! ".join(words).upper(), " | ".join(words), "### ".join(words), "", None]
    junk += [f"{words[0]} " * 200, "".join(f"{word} " * 20 for word in words[:10])]
    rows += [("en", text) for text in junk]
    df = make_documents_df(
        spark, [(n, text, lang) for n, (lang, text) in enumerate(rows)]
    )
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(100), 5, None, 999]], "doc_id long"
    )
    results = classify_quality(df, trusted_df, max_training_documents=50).orderBy(
        "doc_id"
    )
    results = results.collect()
    assert [row.keep for row in results] == [True] * num_valid + [False] * len(junk)
    short_doc = results[num_valid - 1]
    assert short_doc.perplexity > short_doc.highest and results[0].leeway < 1.1
    bounds = {row.lang: (row.lowest, row.highest) for row in results}
    assert bounds["en"] != bounds["de"] and bounds[None] == bounds["rare"]


def test_repeated_words_are_in_vocabulary_and_garbled_text_is_rejected(spark):
    # The rare words, garbled text and keyboard gibberish are synthetic test data.
    rng = random.Random(1)

    def generate_words(count, letters, length=9):
        return " ".join("".join(rng.choices(letters, k=length)) for _ in range(count))

    def make_rare_word_text(seed, letters):
        words = generate_text(seed, 200).split()
        words[::5] = (f"e{word}t" for word in generate_words(40, letters).split())
        return " ".join(words)

    glossary = generate_words(5000, "etaonsh")
    texts = [make_rare_word_text(seed, "etaonsh") for seed in range(60)] + [
        glossary
    ] * 10
    texts += [
        make_rare_word_text(99, "etaonsh"),
        make_rare_word_text(99, string.ascii_lowercase),
    ]
    df = make_documents_df(spark, enumerate([*texts, generate_words(200, "asdfghjkl")]))
    results = classify_quality(df, df.filter("doc_id < 70")).orderBy("doc_id").collect()
    *_, in_vocabulary, clean, garbled, gibberish = results
    assert (clean.keep, garbled.keep, gibberish.keep) == (True, False, False)
    assert clean.spelling < clean.highest_spelling < garbled.spelling
    assert in_vocabulary.spelling is None


def test_bounds_are_calibrated_on_held_out_documents(spark):
    df = make_documents_df(spark, [(n, generate_text(n, 200)) for n in range(60)])
    is_held_out = f"pmod(xxhash64(doc_id), {HOLDOUT_MODULUS}) = 0"
    unused_held_out_ids = (
        spark.range(100, 120).toDF("doc_id").filter(is_held_out).collect()
    )
    training_rows = df.filter(f"NOT {is_held_out}").collect()
    near_duplicates = [
        (new.doc_id, f"{old.text} {generate_text(99, 5)}")
        for new, old in zip(unused_held_out_ids, training_rows)
    ]
    df = df.union(make_documents_df(spark, near_duplicates))
    results_df = classify_quality(df, df)
    assert near_duplicates and not results_df.filter("NOT keep").collect()
    held_out_rows = results_df.filter(f"{is_held_out} AND doc_id < 100").collect()
    scores = [row.perplexity for row in held_out_rows]
    bounds = (min(scores) / 1.5, max(scores) * 1.5)
    assert (held_out_rows[0].lowest, held_out_rows[0].highest) == pytest.approx(
        bounds, rel=2e-3
    )


@pytest.mark.parametrize(
    "rows", [[], with_edge_case_rows(["some text"])], ids=["empty", "odd"]
)
def test_keeps_all_texts_with_words_when_trusted_set_is_empty(spark, rows):
    results_df = classify_quality(
        make_documents_df(spark, rows), make_documents_df(spark, []), order=2
    )
    assert_same_rows(
        results_df.select("doc_id", "highest", "keep"),
        [(doc_id, None, bool(spaced_words(text))) for doc_id, text in rows],
    )
