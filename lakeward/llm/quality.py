"""Filter low-quality documents by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm import kneser_ney
from lakeward.llm.corpus import Steps, persist_result, select_texts
from lakeward.operators.frames import with_columns, repartition_if_small
from lakeward.operators.skew import broadcast_if_small

# Hold out one in N trusted documents to measure the perplexity of unseen high-quality text.
HOLDOUT_MODULUS = 3
# A text counts as memorised if more than this fraction of its tokens end distinct n-grams seen
# in training.
MEMORISED_FRACTION = 0.5
# Quantile resolution: the number of histogram bins per factor of ten in perplexity.
BINS_PER_DECADE = 1000

_VERDICT_COLUMNS = (
    "doc_id",
    "lang",
    "n_tokens",
    "perplexity",
    "lowest",
    "highest",
    "leeway",
    "keep",
)


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    max_training_documents: int = 10_000,
    quantiles: tuple[float, float] = (0.01, 0.99),
    margin: float = 1.5,
    min_trusted_per_language: int = 30,
    log_prob_tolerance: float = 6.0,
) -> DataFrame:
    """Classify ``documents`` (``doc_id``, ``text``, ``lang``) against those listed in ``trusted``.

    Trains a Kneser-Ney model on at most ``max_training_documents`` trusted documents, sampled by
    hash, and scores each text in full. A document is kept if its perplexity lies between the
    ``quantiles`` of the held-out trusted documents in its language, widened by a factor of
    ``margin``. Garbled text scores above this range and repetitive text below it. Quantiles pooled
    over all languages are used when the language is null, has fewer than
    ``min_trusted_per_language`` trusted documents, or has no held-out trusted documents.

    Training texts and their near-duplicates have low perplexity without being repetitive. These
    memorised texts are flagged as ``recited``. They do not contribute to the lower bound and are
    exempt from it.

    A single unusual word can dominate the perplexity of a short text, so a text's total log10
    probability may fall outside the bounds by ``log_prob_tolerance``. This widens the bounds by a
    factor of ``leeway``.

    The per-byte perplexity of a text's out-of-vocabulary words, ``spelling``, must likewise stay
    below ``highest_spelling``. This rejects texts with corruption within words.

    Returns one row per input row, including duplicates, with ``doc_id``, ``lang``, ``n_tokens``,
    ``perplexity``, the language's bounds ``lowest`` and ``highest``, ``leeway``, ``keep``,
    ``recited``, ``spelling`` and ``highest_spelling``. A text that is null or has no words is
    scored on its end-of-text token alone and is never kept. Null ids are never trusted. If no
    trusted documents remain for the quantiles, the bounds are null and all texts with words are
    kept.
    """
    with Steps(documents.sparkSession) as scratch:
        matched_ids = (
            trusted.select("doc_id").intersect(documents.select("doc_id")).dropna()
        )
        trusted_ids = scratch.save(matched_ids)
        training_ids = scratch.save(
            trusted_ids.rows.filter(f"pmod(xxhash64(doc_id), {HOLDOUT_MODULUS}) != 0")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_training_documents)
        )
        sample = select_texts(documents).join(
            broadcast_if_small(training_ids), "doc_id", "left_semi"
        )
        with Steps(documents.sparkSession) as training_scratch:
            sample = repartition_if_small(training_scratch.save(sample).rows, "doc_id")
            model = kneser_ney.train(sample, order, scratch)

        language = F.col("lang").cast("string")
        scores = scratch.save(
            kneser_ney.compute_perplexities(
                select_texts(documents, language), model, scratch
            )
        ).rows
        training_flags = with_columns(
            broadcast_if_small(training_ids), is_trained="true"
        )
        is_memorised = (
            f"is_trained IS TRUE OR n_recalled > {MEMORISED_FRACTION}D * n_tokens"
        )
        scores = with_columns(
            scores.join(training_flags, "doc_id", "left"), recited=is_memorised
        )
        trusted_scores = scores.join(
            broadcast_if_small(trusted_ids), "doc_id", "left_semi"
        )
        bounds = scratch.save(
            _compute_bounds(trusted_scores, quantiles, margin, min_trusted_per_language)
        )
        pooled_bounds = bounds.rows.filter("lang IS NULL").first()
        result = scores.join(broadcast_if_small(bounds), "lang", "left")
        if pooled_bounds:
            result = result.fillna(
                {name: bound for name, bound in pooled_bounds.asDict().items() if bound}
            )
        result = with_columns(
            result, leeway=f"pow(10, {log_prob_tolerance}D / n_tokens)"
        )
        perplexity_ok = "(recited OR perplexity >= lowest / leeway) AND perplexity <= highest * leeway"
        spelling_ok = f"spelling <= highest_spelling * pow(10, try_divide({log_prob_tolerance}D, n_spelt))"
        result = with_columns(
            result,
            keep=f"n_tokens > 1 AND nvl({perplexity_ok} AND {spelling_ok}, true)",
        )
        return persist_result(
            result.select(*_VERDICT_COLUMNS, "recited", "spelling", "highest_spelling")
        ).rows


def _compute_bounds(
    scores: DataFrame, quantiles: tuple[float, float], margin: float, min_documents: int
) -> DataFrame:
    """Compute per-language bounds from histograms. The null-language row has the pooled bounds."""
    stack_args = (
        "'low', IF(recited, NULL, perplexity), 'high', perplexity, 'spelling', spelling"
    )
    measures = with_columns(
        scores, lang="explode(array_distinct(array(lang, NULL)))"
    ).selectExpr("lang", "is_trained", f"stack(3, {stack_args}) AS (measure, value)")
    binned = with_columns(
        measures, step=f"IF(is_trained, NULL, round(log10(value) * {BINS_PER_DECADE}))"
    )
    histogram = with_columns(
        binned.groupBy("lang", "measure", "step").agg(
            F.expr("count(1) AS documents"), F.expr("count(step) AS count")
        ),
        reached="sum(count) OVER (PARTITION BY lang, measure ORDER BY step)",
        total="sum(count) OVER (PARTITION BY lang, measure)",
        trusted="sum(documents) OVER (PARTITION BY lang, measure)",
    )

    def quantile_expr(measure: str, probability: float) -> str:
        bin_expr = f"min(step) FILTER (WHERE measure = '{measure}' AND reached >= {probability}D * total)"
        return f"pow(10, {bin_expr} / {BINS_PER_DECADE})"

    low, high = quantiles
    return (
        histogram.filter(f"count > 0 AND (lang IS NULL OR trusted >= {min_documents})")
        .groupBy("lang")
        .agg(
            F.expr(f"{quantile_expr('low', low)} / {margin}D AS lowest"),
            F.expr(f"{quantile_expr('high', high)} * {margin}D AS highest"),
            F.expr(
                f"{quantile_expr('spelling', high)} * {margin}D AS highest_spelling"
            ),
        )
    )
