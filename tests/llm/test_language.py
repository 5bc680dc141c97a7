import math
from collections import Counter

import pytest

from lakeward.llm import language
from lakeward.llm.language import (
    NgramFeatures,
    identify_languages,
    train_language_model,
    filter_and_label_languages,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows

ALPHABETS = {"de": "etanüsgk", "en": "etaonsh", "ru": "оеаинтс"}


def make_samples(seeds, num_words):
    samples = [
        (generate_text(s, num_words, letters), lang)
        for s in seeds
        for lang, letters in ALPHABETS.items()
    ]
    return [(doc_id, *sample) for doc_id, sample in enumerate(samples)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, "text without a label", None),
        (91, None, "en"),
        (92, "123", "digits"),
    ]
    return train_language_model(
        make_documents_df(spark, make_samples(range(10), 100) + invalid_rows)
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark):
    def extract_ngrams(text):
        padded = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
        ends = (
            end for end in range(3, len(padded) + 1) if padded[end - 2 : end] != "  "
        )
        return [padded[end - length : end] for end in ends for length in (1, 2, 3)]

    training_rows = [(1, "Abba, abé!", "x"), (2, "baab", "x"), (3, "a bab ébb", "y")]
    counts = {
        "x": Counter(extract_ngrams("Abba, abé!") + extract_ngrams("baab")),
        "y": Counter(extract_ngrams("a bab ébb")),
    }
    vocabulary = counts["x"] + counts["y"]

    def reference_prediction(text):
        joint = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 0.1)
                / (counts[lang].total() + 0.1 * len(vocabulary))
                for ngram in extract_ngrams(text)
                if ngram in vocabulary
            )
            for lang, prior in (("x", 2), ("y", 1))
        }
        best_lang = max(joint, key=joint.get)
        return best_lang, pytest.approx(
            joint[best_lang] / sum(joint.values()), rel=1e-5
        )

    texts = ["ab", "B", "é b", "bb a", "zzz"]
    model = train_language_model(
        make_documents_df(spark, training_rows), NgramFeatures(bits=20)
    )
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert collect_rows(predictions_df.drop("doc_id")) == list(
        map(reference_prediction, texts)
    )


def test_identifies_held_out_documents_from_full_text_ignoring_labels(spark, model):
    rows = make_samples(range(100, 140), 15)
    rows.append(
        (
            999,
            generate_text(1, 300, ALPHABETS["en"])
            + generate_text(2, 30_000, ALPHABETS["de"]),
            "de",
        )
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [row[:2] for row in rows], lang="ru"), model
    )
    assert model.languages == ("de", "en", "ru")
    assert_same_rows(
        predictions_df.drop("score"), [(doc_id, lang) for doc_id, _, lang in rows]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows(["́ ²"])
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert_same_rows(
        [
            (row.doc_id, row.lang_pred != "und", 1 / 3 <= row.score <= 1)
            for row in predictions
        ],
        [(doc_id, *[any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows],
    )


def test_filter_drops_undetermined_documents_and_corrects_labels(spark, model):
    rows = [
        *((n, generate_text(n, 50), lang) for n, lang in enumerate(["en", "ru", None])),
        (4, "1", "en"),
    ]
    expected_df = make_documents_df(spark, [row[:2] for row in rows[:3]])
    assert_same_rows(
        filter_and_label_languages(make_documents_df(spark, rows), model, 0.9),
        collect_rows(expected_df),
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_rows(identify_languages(make_documents_df(spark, []), model)) == []
    untrained_model = train_language_model(make_documents_df(spark, []))
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0)]


def test_rejects_matrix_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MATRIX_CELLS", 2 << NgramFeatures().bits)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(make_documents_df(spark, make_samples([1], 5)))
