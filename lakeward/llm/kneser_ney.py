"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998).

The vocabulary holds every word seen at least twice in training. An out-of-vocabulary (OOV) word is
encoded as its shape: the classes of its first and last character. Its spelling, including the word
boundary, is also scored by a byte bigram model fitted on the OOV words of the training texts.
Long runs of one word map to a special code; otherwise they would cost as little as a common word.
An n-gram's word codes are bit-packed into one integer, so a shift gives its context and a mask
gives its lower-order suffix. The empty n-gram is 0.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeward.folders import MaterializedTable
from lakeward.llm import arrays
from lakeward.llm.arrays import pack, unpack
from lakeward.llm.corpus import Steps
from lakeward.llm.sharded import CELLS_SCHEMA, ShardPartitioner, look_up
from lakeward.operators.frames import with_columns, union_all
from lakeward.operators.skew import salted_join

# Character classes used for word shapes. All other ASCII characters form one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".?",
    b",;:",
    b"\"'()[]",
)
BEGIN, END, STUCK, FIRST_SHAPE = 1, 2, 3, 4
FIRST_WORD_CODE = FIRST_SHAPE + (len(BYTE_CLASSES) + 1) ** 2
# After this many consecutive identical words, further repeats are encoded as STUCK.
MAX_RUN_LENGTH = 5
# Log10 weights are integer multiples of this unit, so sums are independent of summation order.
WEIGHT_UNIT = 1e-4
# Discounts for counts 1, 2 and 3+, used when the corpus is too small or regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Marks the start and end of a word in the byte bigram model.
WORD_BOUNDARY = ord(" ")
# Size of the Bloom filter that skips most lookups of unseen n-grams. Does not affect results.
FILTER_BITS = 1 << 25
# Maximum number of passes used to score a corpus. Does not affect results.
MOST_TURNS = 4


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as word codes and packs them into n-grams. ``vocabulary`` holds word hashes."""

    vocabulary: np.ndarray
    order: int

    @property
    def bits(self) -> int:
        return (FIRST_WORD_CODE + len(self.vocabulary) - 1).bit_length()

    @property
    def outcomes(self) -> int:
        """The number of codes that can follow a context."""
        return FIRST_WORD_CODE + len(self.vocabulary) - END

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Encode all texts into one array, wrapping each in ``BEGIN`` and ``END`` markers."""
        return np.concatenate([codes for codes, _, _ in self.pieces(texts)])

    def pieces(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, arrays.Words, np.ndarray]]:
        """Yield each chunk's codes, words, and a mask of the words encoded as shapes."""
        return map(self._encode, _iter_words(texts))

    def _encode(
        self, words: arrays.Words
    ) -> tuple[np.ndarray, arrays.Words, np.ndarray]:
        byte_classes = _build_byte_class_table()
        first_class = byte_classes[words.data[words.starts]]
        last_class = byte_classes[words.data[words.ends - 1]]
        shapes = FIRST_SHAPE + first_class * (len(BYTE_CLASSES) + 1) + last_class
        vocab_indices = arrays.find_indices(self.vocabulary, words.hashes)
        lengths = np.diff(words.offsets)
        offsets = arrays.lengths_to_offsets(lengths + 2)
        codes = np.full(offsets[-1], END, np.uint64)
        codes[offsets[:-1]] = BEGIN
        positions = arrays.concat_ranges(offsets[:-1] + 1, lengths)
        codes[positions] = np.where(
            vocab_indices < 0, shapes, FIRST_WORD_CODE + vocab_indices
        )
        codes[positions[_count_preceding_repeats(words) >= MAX_RUN_LENGTH]] = STUCK
        return codes, words, (vocab_indices < 0) & (codes[positions] != STUCK)

    def grams(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For each order, yield the n-grams ending at every position, left-padded with ``BEGIN``."""
        is_begin = codes == BEGIN
        ngrams = np.zeros_like(codes)
        for _ in range(self.order):
            ngrams = (
                np.where(is_begin, ngrams, np.roll(ngrams, 1)) << self.bits
            ) | codes
            yield ngrams


@dataclass(frozen=True)
class KneserNey:
    """A trained model. A text's log10 probability sums ``weights`` over its n-grams of all orders.

    An n-gram's weight is its gain over backing off, plus its backoff weight as a context. N-grams
    missing from the table have weight 0, so scoring is a single join. ``spelling`` holds the cost
    of each byte bigram in an OOV word, in the same unit.
    """

    coder: NgramEncoder
    weights: MaterializedTable
    spelling: np.ndarray


def train(texts: DataFrame, order: int, scratch: Steps) -> KneserNey:
    """Train a model on the ``text`` column. The model is valid until ``scratch`` is closed.

    A common word is the context or suffix of many n-grams, so those joins are salted against skew.
    """
    encoder = NgramEncoder(_build_vocabulary(texts), order)
    if not 0 < order * encoder.bits < 64:
        raise ValueError(
            f"{order} codes of {encoder.bits} bits do not make a 63-bit n-gram"
        )
    spark = texts.sparkSession
    with ExitStack() as stack:
        term_scratch, *count_scratches = (
            stack.enter_context(Steps(spark)) for _ in range(order + 1)
        )
        count_of_counts = {
            f"n{count}": f"count_if(count = {count})" for count in range(1, 5)
        }
        counts_by_order = [
            count_scratches[-1].save(
                _count_highest_order_ngrams(texts, encoder), **count_of_counts
            )
        ]
        for length in reversed(range(1, order)):
            counts = (
                counts_by_order[0]
                .rows.groupBy(F.expr(f"{_ngram_suffix(length, encoder)} AS gram"))
                .count()
            )
            counts_by_order.insert(
                0, count_scratches[length - 1].save(counts, **count_of_counts)
            )

        lower_order = spark.range(1).selectExpr(
            "id AS gram", f"1D / {encoder.outcomes} AS chance"
        )
        lower_order, lower_order_terms = (
            with_columns(lower_order, weight=_quantised_log_weight("chance")),
            [],
        )
        for length, (counts, count_scratch) in enumerate(
            zip(counts_by_order, count_scratches), 1
        ):
            with Steps(spark) as join_scratch:
                with count_scratch:
                    ngrams, backoffs = _apply_discounts(counts, encoder, term_scratch)
                    ngrams = join_scratch.save(ngrams)
                lower_order_terms += [lower_order.select("gram", "weight"), backoffs]
                lower_order = _interpolate(
                    ngrams, lower_order, _ngram_suffix(length - 1, encoder), encoder
                )
                lower_order = term_scratch.save(
                    lower_order if length < order else lower_order.drop("chance")
                ).rows
        # Highest-order n-grams are never contexts, so each has only one weight term.
        summed = (
            union_all(lower_order_terms)
            .groupBy("gram")
            .agg(F.expr("sum(weight) AS weight"))
        )
        weights = scratch.save(summed.unionByName(lower_order))
    return KneserNey(encoder, weights, _estimate_spelling_costs(texts, encoder))


def compute_perplexities(
    texts: DataFrame, model: KneserNey, scratch: Steps
) -> DataFrame:
    """Replace the ``text`` column with ``n_tokens`` (including the end marker) and ``perplexity``.

    ``spelling`` is the per-byte perplexity of the text's OOV words, or null if there are none, and
    ``n_spelt`` counts their bytes and word endings. It is reported separately from word perplexity
    because a combined score would mostly measure the number of rare words. ``n_recalled`` counts
    the text's distinct highest-order n-grams that have a nonzero weight.

    Looking up all texts at once would use more disk than the texts themselves, so lookups run in
    passes that each release their shuffle files. Every pass resends the weights, so it is sized to
    have more tokens than the model has weights. The result is valid until ``scratch`` is closed.
    """
    encoder = model.coder
    spelling_costs = model.spelling
    bloom_filter = _build_bloom_filter(model.weights.rows)
    spelling_schema = StructType.fromDDL("spelling double, n_spelt bigint")
    passthrough_schema = StructType([*texts.drop("text").schema, *spelling_schema])

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            chunks = []
            for codes, words, is_oov in encoder.pieces(block["text"]):
                bigrams, offsets = _extract_byte_bigrams(words, is_oov)
                chunks.append(
                    (
                        codes,
                        arrays.sums(spelling_costs[bigrams], offsets),
                        np.diff(offsets),
                    )
                )
            codes, costs, lengths = map(np.concatenate, zip(*chunks))
            byte_perplexity = pa.array(
                10 ** (WEIGHT_UNIT * costs / lengths.clip(1)), mask=lengths == 0
            )
            rows = block.drop_columns("text").append_column("spelling", byte_perplexity)
            rows = arrays.to_single_list_array(
                rows.append_column("n_spelt", lengths).to_struct_array()
            )
            yield pa.record_batch(
                {"codes": [pack(codes)], "size": [len(codes)], "rows": rows}
            )

    block_schema = StructType.fromDDL("codes binary, size bigint").add(
        "rows", ArrayType(passthrough_schema)
    )
    encoded = texts.mapInArrow(encode_blocks, block_schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = scratch.save(encoded, size="nvl(sum(size), 0)")
    n_codes = blocks.figures["size"]
    n_passes = max(min(n_codes // model.weights.count, blocks.count, MOST_TURNS), 1)
    partitioner = ShardPartitioner.holding(n_codes // n_passes + model.weights.count)

    def shard_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, weights = (column.to_numpy() for column in batch.columns)
            yield partitioner.cells(0, ngrams.view(np.uint64), weights)

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.iter_rows(batches):
            ngrams_by_order = map(
                np.sort, encoder.grams(unpack(row["codes"], np.uint64))
            )
            distinct = [ngrams[arrays.run_starts(ngrams)] for ngrams in ngrams_by_order]
            keys = np.hstack([np.uint64(0), *distinct])
            yield partitioner.cells(
                row["block"].as_py(), keys[_might_contain(keys, bloom_filter)]
            )

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        row = arrays.first_row(block)
        codes = unpack(row["codes"], np.uint64)
        offsets = np.append(np.flatnonzero(codes == BEGIN), len(codes))
        ngrams_by_order = list(map(arrays.distinct, encoder.grams(codes)))
        keys = np.hstack([np.uint64(0), *(distinct for distinct, _ in ngrams_by_order)])
        weights = np.zeros(len(keys), np.int64)
        n_tokens = np.diff(offsets) - 1
        was_requested = _might_contain(keys, bloom_filter)
        weights[was_requested] = partitioner.read(
            lookup_results, keys[was_requested], 1
        )[0]
        total_weight, start = n_tokens * weights[0], 1
        for distinct, inverse in ngrams_by_order:
            total_weight += arrays.sums(weights[start + inverse], offsets)
            start += len(distinct)
        highest_order, inverse = ngrams_by_order[-1]
        doc_ngrams = (
            np.repeat(np.arange(len(n_tokens)), n_tokens + 1) * len(highest_order)
            + inverse
        )
        doc_ngrams = np.sort(doc_ngrams[weights[-len(highest_order) :][inverse] != 0])
        n_matched = np.bincount(
            doc_ngrams[arrays.run_starts(doc_ngrams)] // len(highest_order),
            None,
            len(n_tokens),
        )
        rows = pa.Table.from_struct_array(row["rows"].values)
        rows = rows.append_column("n_recalled", [n_matched]).append_column(
            "n_tokens", [n_tokens]
        )
        return rows.append_column(
            "perplexity", [10 ** (-WEIGHT_UNIT * total_weight / n_tokens)]
        )

    weight_shards = scratch.save(
        model.weights.rows.mapInArrow(shard_weights, CELLS_SCHEMA)
    ).rows
    score_schema = StructType.fromDDL(
        "n_recalled bigint, n_tokens bigint, perplexity double"
    )

    def score_pass(pass_index: int) -> DataFrame:
        pass_blocks = blocks.rows.filter(
            f"pmod(xxhash64(block), {n_passes}) = {pass_index}"
        )
        lookup_results = look_up(
            pass_blocks.select("block", "codes").mapInArrow(
                build_lookups, CELLS_SCHEMA
            ),
            [weight_shards],
            1,
        )
        cogrouped = pass_blocks.groupBy("block").cogroup(
            lookup_results.groupBy("block")
        )
        return scratch.save(
            cogrouped.applyInArrow(
                score_block, StructType([*passthrough_schema, *score_schema])
            )
        ).rows

    return union_all(map(score_pass, range(n_passes)))


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if not math.prod((n1, n2, n3, n4)):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.full(256, len(BYTE_CLASSES))
    for class_id, members in enumerate(BYTE_CLASSES):
        byte_classes[list(members)] = class_id
    return byte_classes


def _count_preceding_repeats(words: arrays.Words) -> np.ndarray:
    """Count the identical words immediately preceding each word within its text."""
    is_run_start = arrays.run_starts(words.hashes)
    is_run_start[words.offsets[words.offsets < len(is_run_start)]] = True
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(positions * is_run_start)


def _iter_words(texts: pa.Array) -> Iterator[arrays.Words]:
    for chunk in arrays.iter_chunks(texts):
        yield arrays.split_words(chunk, arrays.WHITESPACE, fold_case=False)


def _build_vocabulary(texts: DataFrame) -> np.ndarray:
    """Return word hashes, most frequent first. Words seen once are left out to train the shapes."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            yield _count_ngrams(
                np.hstack([words.hashes for words in _iter_words(block["text"])])
            )

    counts = _summed(
        texts.select("text").mapInArrow(count_words, "gram bigint, count bigint")
    )
    repeated = counts.filter("count > 1").toArrow()
    ranked = repeated.sort_by([("count", "descending"), ("gram", "ascending")])
    return ranked["gram"].to_numpy().view(np.uint64)


def _extract_byte_bigrams(
    words: arrays.Words, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' byte bigrams, including word boundaries, and per-text offsets."""
    starts = words.starts[is_selected]
    lengths = (words.ends - words.starts)[is_selected] + 1
    offsets = arrays.lengths_to_offsets(lengths)
    word_bytes = words.data.take(
        arrays.concat_ranges(starts, lengths), mode="clip"
    ).astype(np.uint16)
    word_bytes[offsets[1:] - 1] = WORD_BOUNDARY
    return (np.roll(word_bytes, 1) << 8) | word_bytes, offsets[
        arrays.lengths_to_offsets(is_selected)[words.offsets]
    ]


def _estimate_spelling_costs(texts: DataFrame, encoder: NgramEncoder) -> np.ndarray:
    """Estimate byte bigram costs, smoothed with one pseudocount per context spread over all bytes."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            for _, words, is_oov in encoder.pieces(block["text"]):
                yield _count_ngrams(
                    _extract_byte_bigrams(words, is_oov)[0].astype(np.int64)
                )

    observed = _summed(
        texts.select("text").mapInArrow(count_bigrams, "gram bigint, count bigint")
    ).toArrow()
    counts = np.full((256, 256), 1 / 256)
    counts.flat[observed["gram"].to_numpy()] += observed["count"].to_numpy()
    costs = np.log10(counts.sum(axis=1, keepdims=True) / counts)
    # The word shape already accounts for the first byte's class, so condition on that class.
    byte_classes = _build_byte_class_table()
    costs[WORD_BOUNDARY] = np.log10(
        np.bincount(byte_classes, counts[WORD_BOUNDARY])[byte_classes]
        / counts[WORD_BOUNDARY]
    )
    return np.rint(costs / WEIGHT_UNIT).astype(np.int64).ravel()


def _build_bloom_filter(weights: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter over the n-grams in ``weights``."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, masks = _bloom_filter_bits(
                batch["gram"].to_numpy().view(np.uint64)
            )
            yield pa.record_batch({"place": indices, "bits": masks.view(np.int64)})

    ngram_masks = weights.select("gram").mapInArrow(
        hash_ngrams, "place bigint, bits bigint"
    )
    merged_masks = (
        ngram_masks.groupBy("place").agg(F.expr("bit_or(bits) AS bits")).toArrow()
    )
    bloom_filter = np.zeros(FILTER_BITS // 64, np.uint64)
    bloom_filter[merged_masks["place"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _bloom_filter_bits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix64(ngrams) & (FILTER_BITS - 1)
    return (hashes >> 6).view(np.int64), 1 << (hashes & 63)


def _might_contain(ngrams: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    indices, masks = _bloom_filter_bits(ngrams)
    return (bloom_filter[indices] & masks) > 0


def _count_highest_order_ngrams(texts: DataFrame, encoder: NgramEncoder) -> DataFrame:
    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches):
            codes = encoder.encode(block["text"])
            *_, highest_order = encoder.grams(codes)
            yield _count_ngrams(highest_order[codes != BEGIN])

    return _summed(
        texts.select("text").mapInArrow(count_block_ngrams, "gram bigint, count bigint")
    )


def _count_ngrams(ngrams: np.ndarray) -> pa.RecordBatch:
    distinct, counts = np.unique(ngrams, return_counts=True)
    return pa.record_batch({"gram": distinct.view(np.int64), "count": counts})


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(F.expr("sum(count) AS count"))


def _ngram_suffix(length: int, encoder: NgramEncoder) -> str:
    """Return a SQL expression for the last ``length`` words of ``gram``."""
    return f"gram & {(1 << length * encoder.bits) - 1}L"


def _quantised_log_weight(factor: str) -> str:
    return f"CAST(rint(log10({factor}) / {WEIGHT_UNIT}D) AS BIGINT)"


def _apply_discounts(
    counts: MaterializedTable, encoder: NgramEncoder, scratch: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return the discounted n-grams of one order and the backoff weights of their contexts.

    ``own`` is an n-gram's discounted conditional probability divided by its context's ``backoff``.
    """
    d1, d2, d3_plus = modified_discounts(**counts.figures)
    discount = f"CASE count WHEN 1 THEN {d1}D WHEN 2 THEN {d2}D ELSE {d3_plus}D END"
    ngrams = with_columns(counts.rows, context=f"shiftright(gram, {encoder.bits})")
    aggregates = F.expr("sum(count) AS total"), F.expr(
        f"sum({discount}) / sum(count) AS backoff"
    )
    contexts = scratch.save(ngrams.groupBy("context").agg(*aggregates)).rows
    max_rows_per_key = min(counts.count, encoder.outcomes)
    joined = salted_join(
        ngrams, contexts, ["context"], ["gram"], longest=max_rows_per_key
    )
    return (
        joined.selectExpr(
            "gram", f"(count - {discount}) / total / backoff AS own", "backoff"
        ),
        contexts.selectExpr(
            "context AS gram", f"{_quantised_log_weight('backoff')} AS weight"
        ),
    )


def _interpolate(
    ngrams: MaterializedTable,
    lower_order: DataFrame,
    shorter: str,
    encoder: NgramEncoder,
) -> DataFrame:
    """Compute one order's interpolated probabilities (``chance``) and log gains (``weight``)."""
    suffix_probs = lower_order.selectExpr("gram AS shorter", "chance AS below")
    rows = with_columns(ngrams.rows, shorter=shorter)
    max_rows_per_key = min(ngrams.count, encoder.outcomes)
    return salted_join(
        rows, suffix_probs, ["shorter"], ["gram"], longest=max_rows_per_key
    ).selectExpr(
        "gram",
        "backoff * (own + below) AS chance",
        f"{_quantised_log_weight('1 + own / below')} AS weight",
    )
