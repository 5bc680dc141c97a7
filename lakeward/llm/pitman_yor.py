"""Compute perplexity under a hierarchical Pitman-Yor language model trained on the corpus itself.

1. Encode the texts as blocks of word codes.
2. Look up the corpus-wide count of each block's n-grams, and assign each n-gram to one owner block.
3. Run Gibbs sweeps in which owners resample the Chinese restaurant process (CRP) seating of their
   repeated n-grams. Between sweeps, aggregate the totals for contexts and parent n-grams across
   blocks, as in other distributed Gibbs samplers.
4. For each block, look up the totals from the final sweeps, replay their random draws for the
   block's n-grams, and average the predictive probabilities.

No counts are pruned and nothing is broadcast, so the model scales with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.folders import MaterializedTable
from lakeward.llm import arrays
from lakeward.llm.arrays import pack, unpack
from lakeward.llm.corpus import Steps, persist_result, select_texts
from lakeward.llm.seating import PitmanYorPrior, Ngrams, CountDeltas, find_ngrams
from lakeward.llm.sharded import (
    CELLS_SCHEMA,
    ShardPartitioner,
    sum_by_key,
    look_up,
    exchange_counts,
)

# Arbitrary sentinel hashes for the begin-of-text and end-of-text markers.
BEGIN = 0x243F6A8885A308D3
END = 0x13198A2E03707344
DELTA_FIELD_COUNT = len(CountDeltas._fields)

_BLOCKS_SCHEMA = """doc_ids array<bigint>, trains array<boolean>, lengths binary, words binary,
    codes binary, n_codes bigint, n_words bigint"""
_DISHES_SCHEMA = """block bigint, keys binary, contexts binary, parents binary, ends binary,
    counts binary, owned binary, n_words bigint, once array<bigint>, twice array<bigint>"""
_SCORES_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
    train_tokens bigint, base_score double, score double"""


def score_documents(
    documents: DataFrame,
    is_train: Column,
    order: int = 2,
    burn_in: int = 3,
    samples: int = 3,
    strength: float = 10.0,
    discounts: Sequence[float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Score all documents with an n-gram model trained on the rows where ``is_train`` is true.

    Tokens are whitespace-separated words, with ASCII letters lowercased, plus one end marker. The
    vocabulary consists of the training tokens and one unknown token. ``discounts`` has one value
    between 0 and 1 per order, starting with unigrams. By default it is estimated from the number
    of n-grams seen once and twice.

    Each input row produces ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with
    add-one smoothing), ``score`` (log10 probability under the trained model) and ``perplexity``.
    Results are independent of partitioning.

    A null or empty text consists of only the end marker, a null ``is_train`` holds the row out,
    and null IDs are passed through. Rows are not deduplicated. If there are no training rows, every
    token is unknown and every score is 0.
    """
    if order < 1 or samples < 1 or burn_in < 1 or strength <= 0:
        raise ValueError("order, samples, burn_in and strength must be positive")
    if discounts and (len(discounts) != order or not all(0 < d < 1 for d in discounts)):
        raise ValueError(f"give {order} discounts between 0 and 1")
    spark = documents.sparkSession
    texts_df = select_texts(
        documents, F.coalesce(is_train, F.lit(False)).alias("trains")
    )
    with Steps(spark) as scratch:
        blocks = scratch.save(
            _encode(texts_df, order), codes="sum(n_codes)", words="sum(n_words)"
        )
        n_codes, n_words = (blocks.figures[name] or 0 for name in ("codes", "words"))
        ngram_partitioner = ShardPartitioner.holding(n_words + (order - 1) * n_codes)
        totals_partitioner = ShardPartitioner.holding(
            (samples + 1) * (n_words + max(order - 2, 0) * n_codes)
        )
        counts_df = scratch.save(
            exchange_counts(_count(blocks.rows, order, ngram_partitioner))
        ).rows
        with Steps(spark) as sampling_scratch:
            owned_ngrams = _save_dishes(
                blocks.rows, counts_df, order, ngram_partitioner, sampling_scratch
            )
            prior = PitmanYorPrior(
                tuple(discounts or _estimate_discounts(owned_ngrams, order)),
                strength,
                1 / (owned_ngrams.figures["vocabulary"] + 1),
                seed,
            )
            totals = []
            for sweep in range(burn_in + samples):
                deltas_df = _run_sweep(
                    owned_ngrams.rows, totals[-1:], prior, sweep, totals_partitioner
                )
                totals.append(
                    (sampling_scratch if sweep < burn_in - 1 else scratch)
                    .save(deltas_df)
                    .rows
                )
        requests_df = _build_context_requests(blocks.rows, order, totals_partitioner)
        responses_df = look_up(requests_df, totals[burn_in - 1 :], DELTA_FIELD_COUNT)
        scorer = _Scorer(
            prior, range(burn_in, len(totals)), ngram_partitioner, totals_partitioner
        )
        scores_df = persist_result(
            scorer.apply(blocks.rows, counts_df, responses_df)
        ).rows
    return scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _encode(texts_df: DataFrame, order: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            words = arrays.split_words(block["text"], arrays.WHITESPACE)
            lengths = np.diff(words.offsets)
            offsets = arrays.lengths_to_offsets(lengths + order)
            token_hashes = np.full(offsets[-1], BEGIN, np.uint64)
            token_hashes[arrays.concat_ranges(offsets[:-1] + order - 1, lengths)] = (
                words.hashes
            )
            token_hashes[offsets[1:] - 1] = END
            vocabulary, codes, counts = np.unique(
                token_hashes, return_inverse=True, return_counts=True
            )
            # Assign small codes to frequent words for better compression.
            frequency_order = np.argsort(-counts, kind="stable")
            yield pa.record_batch(
                {
                    "doc_ids": arrays.to_single_list_array(block["doc_id"]),
                    "trains": arrays.to_single_list_array(block["trains"]),
                    "lengths": [pack(lengths + 1)],
                    "words": [pack(vocabulary[frequency_order])],
                    "codes": [pack(np.argsort(frequency_order)[codes])],
                    "n_codes": [len(codes)],
                    "n_words": [len(vocabulary)],
                }
            )

    return texts_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


class _Block:
    """A deserialized block. Each text has ``order - 1`` begin markers, its words and an end marker."""

    def __init__(self, row: pa.StructScalar, order: int):
        self.number = row["block"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.trains = row["trains"].values.to_numpy(zero_copy_only=False)
        self.lengths = unpack(row["lengths"])
        self.starts = (
            arrays.lengths_to_offsets(self.lengths + order - 1)[:-1] + order - 1
        )
        vocabulary = unpack(row["words"], np.uint64)
        codes = unpack(row["codes"])
        self.grams, self.endings = find_ngrams(vocabulary, codes, order)

    def tokens(self) -> np.ndarray:
        """Return the positions of the tokens that the model predicts."""
        return arrays.concat_ranges(self.starts, self.lengths)

    def training_counts(self) -> np.ndarray:
        """Count n-grams in training texts. Runs of begin markers count once per text, as contexts."""
        padding = int(len(self.endings) > 1)
        positions = arrays.concat_ranges(
            self.starts[self.trains] - padding, self.lengths[self.trains] + padding
        )
        n_ngrams = len(self.grams.keys)
        counts = sum(
            np.bincount(ngram_ids[positions], minlength=n_ngrams)
            for ngram_ids in self.endings
        )
        counts[0] = self.lengths[self.trains].sum()
        return counts


def _count(
    blocks_df: DataFrame, order: int, partitioner: ShardPartitioner
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.iter_rows(batches):
            block = _Block(row, order)
            yield partitioner.cells(
                block.number, block.grams.keys, block.training_counts()
            )

    return blocks_df.mapInArrow(count_partition, CELLS_SCHEMA)


def _save_dishes(
    blocks_df: DataFrame,
    counts_df: DataFrame,
    order: int,
    partitioner: ShardPartitioner,
    scratch: Steps,
) -> MaterializedTable:
    """Materialize the repeated n-grams each block owns, and count n-grams seen once or twice."""

    def select_owned_ngrams(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(arrays.first_row(rows), order)
        totals, is_owner = np.divmod(
            partitioner.read(responses, block.grams.keys, 1)[0], 2
        )
        is_predicted = np.zeros(len(totals), bool)
        for ngram_ids in block.endings:
            is_predicted[ngram_ids[block.tokens()]] = True
        owned_totals = totals * (is_predicted & (is_owner == 1))
        totals_by_level = [owned_totals[level] for level in block.grams.levels]
        ngrams, selected = block.grams.supporting(owned_totals > 1)
        columns = {
            **ngrams._asdict(),
            "counts": totals[selected],
            "owned": owned_totals[selected] > 1,
        }
        return pa.table(
            {
                "block": [block.number],
                **{name: [pack(values)] for name, values in columns.items()},
                "n_words": [np.count_nonzero(totals_by_level[0])],
                "once": [[np.count_nonzero(counts == 1) for counts in totals_by_level]],
                "twice": [
                    [np.count_nonzero(counts == 2) for counts in totals_by_level]
                ],
            }
        )

    rare_count_aggs = {
        f"{name}_{level}": f"nvl(sum({name}[{level}]), 0)"
        for name in ("once", "twice")
        for level in range(order)
    }
    ngrams_df = (
        blocks_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(select_owned_ngrams, _DISHES_SCHEMA)
    )
    return scratch.save(ngrams_df, vocabulary="nvl(sum(n_words), 0)", **rare_count_aggs)


def _estimate_discounts(owned_ngrams: MaterializedTable, order: int) -> Iterator[float]:
    """Yield Ney's estimate n1 / (n1 + 2 n2) per order, adding one to both counts to avoid 0 and 1."""
    for level in range(order):
        n1, n2 = (
            owned_ngrams.figures[f"{name}_{level}"] + 1 for name in ("once", "twice")
        )
        yield n1 / (n1 + 2 * n2)


def _run_sweep(
    ngrams_df: DataFrame,
    prev_totals: list[DataFrame],
    prior: PitmanYorPrior,
    sweep: int,
    partitioner: ShardPartitioner,
) -> DataFrame:
    """Run one Gibbs sweep and return the aggregated count deltas.

    The first sweep starts from zero deltas, which corresponds to one CRP table per customer.
    """

    def unpack_ngrams(row: pa.StructScalar) -> Ngrams:
        index_arrays = (unpack(row[name]) for name in ("contexts", "parents", "ends"))
        return Ngrams(unpack(row["keys"], np.uint64), *index_arrays)

    def resample_block(
        row: pa.StructScalar, responses: pa.Table | None = None
    ) -> pa.RecordBatch:
        ngrams = unpack_ngrams(row)
        counts = unpack(row["counts"])
        context_keys = ngrams.keys[: ngrams.restaurants]
        prev_deltas = np.zeros((DELTA_FIELD_COUNT, len(context_keys)), np.int64)
        if responses is not None:
            prev_deltas = partitioner.read(responses, context_keys, DELTA_FIELD_COUNT)
        seating = prior.seat(ngrams, counts, CountDeltas(*prev_deltas), sweep)
        deltas = CountDeltas.of(seating, ngrams, counts, unpack(row["owned"]) == 1)
        return partitioner.cells(row["block"].as_py(), context_keys, *deltas)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.iter_rows(batches):
            ngrams = unpack_ngrams(row)
            yield partitioner.cells(
                row["block"].as_py(), ngrams.keys[: ngrams.restaurants]
            )

    if not prev_totals:
        deltas_df = ngrams_df.mapInArrow(
            lambda batches: map(resample_block, arrays.iter_rows(batches)), CELLS_SCHEMA
        )
    else:
        responses_df = look_up(
            ngrams_df.mapInArrow(build_requests, CELLS_SCHEMA),
            prev_totals,
            DELTA_FIELD_COUNT,
        )
        cogrouped = ngrams_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        deltas_df = cogrouped.applyInArrow(
            lambda rows, responses: pa.table(
                resample_block(arrays.first_row(rows), responses)
            ),
            CELLS_SCHEMA,
        )
    return sum_by_key(deltas_df, DELTA_FIELD_COUNT)


def _build_context_requests(
    blocks_df: DataFrame, order: int, partitioner: ShardPartitioner
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.iter_rows(batches):
            vocabulary = unpack(row["words"], np.uint64)
            codes = unpack(row["codes"])
            ngrams = find_ngrams(vocabulary, codes, order - 1)[0]
            yield partitioner.cells(
                row["block"].as_py(), ngrams.keys[: ngrams.ends[order - 1]]
            )

    return blocks_df.select("block", "words", "codes").mapInArrow(
        build_requests, CELLS_SCHEMA
    )


class _Scorer(NamedTuple):
    franchise: PitmanYorPrior
    sweeps: range
    gram_shards: ShardPartitioner
    total_shards: ShardPartitioner

    def apply(
        self, blocks_df: DataFrame, counts_df: DataFrame, totals_df: DataFrame
    ) -> DataFrame:
        responses_df = counts_df.withColumn("is_count", F.lit(True)).unionByName(
            totals_df.withColumn("is_count", F.lit(False))
        )
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, responses: self._score(rows, responses), _SCORES_SCHEMA
        )

    def _score(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(arrays.first_row(rows), len(self.franchise.discounts))
        is_count = pc.field("is_count")
        counts = (
            self.gram_shards.read(responses.filter(is_count), block.grams.keys, 1)[0]
            // 2
        )
        probabilities = self._average(block.grams, counts, responses.filter(~is_count))
        positions = block.tokens()
        offsets = arrays.lengths_to_offsets(block.lengths)
        word_counts = counts[block.endings[0][positions]]
        unigram_probabilities = (word_counts + 1) / (
            counts[0] + round(1 / self.franchise.base)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.trains,
                "n_tokens": block.lengths,
                "n_known": arrays.sums(word_counts > 0, offsets),
                "train_tokens": np.full(len(block.lengths), counts[0]),
                "base_score": arrays.sums(np.log10(unigram_probabilities), offsets),
                "score": arrays.sums(
                    np.log10(probabilities[block.endings[-1][positions]]), offsets
                ),
            }
        )

    def _average(
        self, ngrams: Ngrams, counts: np.ndarray, responses: pa.Table
    ) -> np.ndarray:
        context_keys = ngrams.keys[: ngrams.restaurants]
        n_states = len(self.sweeps) + 1
        delta_fields = self.total_shards.read(
            responses, context_keys, n_states * DELTA_FIELD_COUNT
        )
        deltas = [CountDeltas(*state) for state in np.split(delta_fields, n_states)]
        probability_sums = np.zeros(len(counts))
        for sweep, prev_deltas, next_deltas in zip(self.sweeps, deltas, deltas[1:]):
            seating = self.franchise.seat(ngrams, counts, prev_deltas, sweep)
            probability_sums += self.franchise.predict(
                ngrams, counts, seating, next_deltas
            )
        return probability_sums / len(self.sweeps)
