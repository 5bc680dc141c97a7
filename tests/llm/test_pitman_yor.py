import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import sharded
from lakeward.llm.pitman_yor import score_documents
from lakeward.llm.seating import sample_table_counts
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, discount, strength, base_prob):
        self.discount = discount
        self.strength = strength
        self.base = base_prob
        self.tables = defaultdict(list)
        self.guests = Counter()
        self.occupied = Counter()
        self.random = random.Random(0)

    def pull(self, ngram):
        backoff_prob = self.chance(ngram[1:]) if ngram[1:] else self.base
        return (
            self.strength + self.discount * self.occupied[ngram[:-1]]
        ) * backoff_prob

    def chance(self, ngram):
        discounted_count = sum(self.tables[ngram]) - self.discount * len(
            self.tables[ngram]
        )
        return (discounted_count + self.pull(ngram)) / (
            self.strength + self.guests[ngram[:-1]]
        )

    def move(self, ngram, delta):
        tables = self.tables[ngram]
        weights = (
            [*(n - self.discount for n in tables), self.pull(ngram)]
            if delta > 0
            else tables
        )
        (table_index,) = self.random.choices(range(len(weights)), weights)
        sizes = [*tables, 0]
        sizes[table_index] += delta
        self.tables[ngram] = list(filter(None, sizes))
        self.guests[ngram[:-1]] += delta
        if len(self.tables[ngram]) != len(tables):
            self.occupied[ngram[:-1]] += delta
            if ngram[1:]:
                self.move(ngram[1:], delta)


def extract_ngrams(text, order):
    tokens = [*["<begin>"] * (order - 1), *spaced_words(text), "<end>"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


@pytest.mark.parametrize(
    ("customers", "pull", "discount"),
    [(2, 0.3, 0.8), (7, 2.0, 0.5), (48, 30.0, 0.9), (49, 0.01, 0.8), (600, 40.0, 0.7)],
)
def test_sampled_table_counts_match_exact_mean_and_variance(customers, pull, discount):
    weights = np.array([1.0])
    for num_seated in range(1, customers):
        existing_table_weights = weights * (
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(0, weights * pull)
        weights /= weights.sum()
    table_counts = np.arange(1, customers + 1)
    mean = weights @ table_counts
    random_bits = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, pull), discount, random_bits
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.var() == pytest.approx(
        weights @ (table_counts - mean) ** 2, rel=0.06, abs=0.02
    )


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_scores_match_reference_sampler_and_beat_unigram_baseline(
    spark, order
):
    texts = [generate_text(seed, 120) for seed in range(50)]
    training_ngrams = [
        ngram for text in texts[:40] for ngram in extract_ngrams(text, order)
    ]
    held_out_ngrams = [
        ngram for text in texts[40:] for ngram in extract_ngrams(text, order)
    ]
    model = ReferenceSampler(
        0.7, 10, 1 / (len({ngram[-1] for ngram in training_ngrams}) + 1)
    )
    probs = np.zeros(len(held_out_ngrams))
    for sweep in range(10):
        for ngram in training_ngrams:
            for delta in (-1, 1) if sweep else (1,):
                model.move(ngram, delta)
        probs += [
            model.chance(ngram) / 4 if sweep >= 6 else 0 for ngram in held_out_ngrams
        ]

    df = make_documents_df(spark, enumerate(texts))
    scores_df = score_documents(
        df, F.expr("doc_id < 40"), order, discounts=[0.7] * order
    )
    score, base_score = (
        scores_df.filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert score == pytest.approx(np.log10(probs).sum(), rel=0.01)
    assert score > 0.9 * base_score


def test_probabilities_sum_to_one_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    # A unigram model gives "w" the probability P(w) P(end), and the empty text P(end).
    training_texts = [generate_text(seed, 60) for seed in range(8)]
    eval_texts = [
        "",
        "unseen",
        *{word for text in training_texts for word in spaced_words(text)},
    ]
    df = make_documents_df(spark, enumerate([*eval_texts, *training_texts]))

    def compute_scores(order):
        scores_df = score_documents(df, F.col("doc_id") >= len(eval_texts), order, 1, 1)
        return [row.score for row in scores_df.orderBy("doc_id").collect()]

    end_prob, *word_probs = 10 ** np.array(compute_scores(1)[: len(eval_texts)])
    assert end_prob + sum(word_probs) / end_prob == pytest.approx(1)
    expected_scores = compute_scores(2)
    monkeypatch.setattr(sharded, "KEYS_PER_SHARD", 100)
    monkeypatch.setattr("lakeward.operators.frames.cores", lambda df: 5)
    assert compute_scores(2) == pytest.approx(expected_scores, rel=1e-12)


def test_counts_and_base_scores_for_edge_case_rows(spark):
    rows = with_edge_case_rows(["one Two two", "two three", "<end> three"])
    training_mask = [doc_id is not None and doc_id % 3 != 1 for doc_id, _ in rows]
    tokenized_docs = [[*spaced_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_training in zip(tokenized_docs, training_mask)
        if is_training
        for token in tokens
    )
    expected = [
        (
            doc_id,
            not is_training,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
                    for t in tokens
                )
            ),
        )
        for (doc_id, _), tokens, is_training in zip(rows, tokenized_docs, training_mask)
    ]
    scores = score_documents(
        make_documents_df(spark, rows), F.expr("doc_id % 3 != 1"), 2, 1, 1
    ).collect()

    def sort_by_id(results):
        return sorted(results, key=lambda result: str(result[0]))

    assert sort_by_id(row[:6] for row in scores) == sort_by_id(expected)
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scores)


@pytest.mark.parametrize("rows", [[], [(1, "never trained on")]])
def test_empty_training_set_gives_zero_scores(spark, rows):
    scores = score_documents(
        make_documents_df(spark, rows), F.lit(False), 2, 1, 1
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in scores] == [
        (0, 0, 0)
    ] * len(rows)
