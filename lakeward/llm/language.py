"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.sql import identifier
from lakeward.llm import arrays
from lakeward.llm.corpus import Steps, persist_result, select_texts, exclude_documents
from lakeward.operators.skew import broadcast_if_small

UNDETERMINED = "und"
# Size limit for the language-by-bucket matrix, which is collected to the driver and broadcast.
MAX_MATRIX_CELLS = 1 << 24
# Each character expands to several integers; batches of this size still fit in the CPU cache.
BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of 1 to ``longest`` characters, hashed to ``bits`` bits.

    Letters and combining marks are lowercased, and all other characters are separators. N-grams
    are extracted at each letter and at the separator that ends a word.
    """

    longest: int = 3
    bits: int = 16

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's row index and bucket per length, and a mask of rows with letters."""
        padded = [f"{' ' * (self.longest - 1)}{text} " for text in texts.to_pylist()]
        offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(code_points))
        lowercased = np.zeros(alphabet[-1] + 1, np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        for code_point in alphabet.tolist():
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                lowercased[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        chars = lowercased[code_points]
        positions = np.flatnonzero(chars | np.roll(chars, 1))
        hashes, buckets = np.zeros_like(chars), []
        for _ in range(self.longest):
            hashes = (np.roll(hashes ^ (hashes >> 15), 1) + chars + 1) * 0x9E3779B1
            buckets.append(hashes[positions] >> (32 - self.bits))
        rows = np.repeat(
            np.arange(len(padded)), np.diff(np.searchsorted(positions, offsets))
        )
        return (
            rows,
            np.array(buckets),
            np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log priors of the ``languages`` and per-language log likelihoods of each hash bucket."""

    features: NgramFeatures
    languages: tuple[str, ...]
    priors: np.ndarray
    matrix: np.ndarray


def train_language_model(
    documents: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full ``text`` of every document with a non-null ``lang``.

    Duplicate rows are counted each time they occur. Tasks pre-aggregate their counts before the
    shuffle, so a dominant language does not cause skew.
    """
    labelled = documents.selectExpr("doc_id", "text", "CAST(lang AS STRING) AS lang")
    labelled = labelled.filter("lang IS NOT NULL")
    max_languages = MAX_MATRIX_CELLS >> features.bits
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {features.bits} bits"
        )
    languages = pa.array(list(doc_counts), pa.string())
    n_cells = len(doc_counts) << features.bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in arrays.iter_blocks(batches, BATCH_BYTES):
            rows, buckets, _ = features.of(batch["text"])
            labels = pc.index_in(batch["lang"], languages).to_numpy().astype(np.intp)
            np.add.at(counts, ((labels << features.bits)[rows] + buckets).ravel(), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = select_texts(labelled, "lang").mapInArrow(
        count_features, "cell bigint, count bigint"
    )
    with Steps(documents.sparkSession) as scratch:
        summed = partial_counts.groupBy("cell").agg(F.expr("sum(count) AS count"))
        totals = scratch.save(summed).rows.toArrow()
    counts = np.zeros((len(doc_counts), 1 << features.bits))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    # Languages without any letters and buckets unused by every language carry no signal.
    language_mask = counts.any(axis=1)
    bucket_mask = counts.any(axis=0)
    smoothed = counts[language_mask][:, bucket_mask] + smoothing
    matrix = np.zeros((len(smoothed), len(bucket_mask)), np.float32)
    matrix[:, bucket_mask] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    class_counts = np.array(list(doc_counts.values()), float)[language_mask]
    names = tuple(
        name for name, has_features in zip(doc_counts, language_mask) if has_features
    )
    return LanguageModel(
        features, names, np.log(class_counts / class_counts.sum()), matrix
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, ``lang_pred`` and ``score`` for each input row.

    Predictions use the full text and no other column. The score is the posterior probability of
    the predicted language, with ties broken by language name. Null text, text without letters, or
    a model with no languages yields ``und`` with score 0. No shuffle is required.
    """
    features, priors = model.features, model.priors
    names = pa.array([*model.languages, UNDETERMINED])
    matrix = documents.sparkSession.sparkContext.broadcast(model.matrix)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        best_index = np.full(len(batch), len(priors))
        posterior = np.zeros(len(batch))
        if len(priors):
            rows, buckets, has_letters = features.of(batch["text"])
            log_probs = (
                _sparse_product(rows, buckets, len(batch), matrix.value)
                + priors[:, None]
            )
            log_probs = log_probs[:, has_letters]
            best_index[has_letters] = log_probs.argmax(axis=0)
            posterior[has_letters] = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(
                axis=0
            )
        predictions = batch.drop_columns("text").append_column(
            "lang_pred", names.take(best_index)
        )
        return predictions.append_column("score", pa.array(posterior))

    texts = select_texts(documents, *passthrough_cols)
    schema = texts.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(
        lambda batches: map(predict, arrays.iter_blocks(batches, BATCH_BYTES)), schema
    )


def filter_and_label_languages(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``lang`` to it.

    Only rejected and relabelled rows are joined back, by id; see ``corpus.exclude_documents``.
    """
    predictions = identify_languages(documents, model, "lang")
    is_rejected = f"score < {min_score}D OR lang_pred = '{UNDETERMINED}'"
    changes = persist_result(
        predictions.filter(f"{is_rejected} OR lang IS DISTINCT FROM lang_pred")
    ).rows
    corrections = persist_result(
        changes.groupBy("doc_id").agg(F.min("lang_pred").alias("lang"))
    )
    retained = exclude_documents(documents, changes.filter(is_rejected))
    new_labels = broadcast_if_small(corrections)
    columns = {name: retained[identifier(name)] for name in retained.columns}
    columns["lang"] = F.coalesce(new_labels["lang"], retained["lang"]).alias("lang")
    return retained.join(new_labels, "doc_id", "left").select(*columns.values())


def _sparse_product(
    rows: np.ndarray, buckets: np.ndarray, n_rows: int, matrix: np.ndarray
) -> np.ndarray:
    """Build a CSR matrix of bucket counts and multiply it by each language's weights."""
    n_buckets = matrix.shape[1]
    cell_dtype = np.promote_types(np.min_scalar_type(n_rows * n_buckets), np.uint32)
    cells, counts = np.unique(
        (rows * n_buckets).astype(cell_dtype) + buckets, return_counts=True
    )
    offsets = np.searchsorted(
        cells, (np.arange(n_rows + 1) * n_buckets).astype(cell_dtype)
    )
    columns = (cells & (n_buckets - 1)).astype(np.intp)
    return np.array(
        [arrays.sums(weights[columns] * counts, offsets) for weights in matrix]
    )
