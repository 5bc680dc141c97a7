"""Test token counts and byte-level BPE against the reference tokenizer libraries."""

import base64
import random
import struct
from itertools import batched

import pytest
import sentencepiece
import tiktoken
import tokenizers

from lakeward.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts
from lakeward.llm.plans import tokenizer_file
from lakeward.llm.token_counts import Tokenizer, count_tokens
from lakeward.operators.skew import BROADCAST_ROWS_SETTING
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows


def library_counter(name):
    path = str(tokenizer_file(name))
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text))


def library_encoder(name):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


def count_cache_entries(spark, cache_dir):
    return spark.read.parquet(str(cache_dir), recursiveFileLookup=True).count()


def test_counts_match_libraries_and_cache_is_isolated_per_tokenizer(
    spark, setting, tmp_path
):
    setting(BROADCAST_ROWS_SETTING, 0)
    rows = [
        *with_edge_case_rows([generate_text(1, 300), generate_text(1, 300)]),
        (1, "another text under the same id"),
    ]
    for name in ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"):
        reference_count, tokenizer = library_counter(name), Tokenizer.load(
            tokenizer_file(name)
        )
        assert_same_rows(
            count_tokens(make_documents_df(spark, rows), tokenizer, str(tmp_path)),
            [
                (i, len((text or "").encode()), reference_count(text or ""), False)
                for i, text in rows
            ],
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    name = "piece_bpe_32k.model"
    reference_count = library_counter(name)
    tokenizer = Tokenizer.load(tokenizer_file(name))

    def run_count(*texts):
        counts = count_tokens(
            make_documents_df(spark, enumerate(texts)), tokenizer, str(tmp_path)
        )
        counts = counts.orderBy("doc_id").collect()
        assert [row.n_tokens for row in counts] == list(map(reference_count, texts))
        return [row.was_cached for row in counts], count_cache_entries(spark, tmp_path)

    # SentencePiece treats U+2581 as a space, so both variants have the same digest.
    assert run_count("a b", "a b", "a▁b", "c") == ([False] * 4, 2)
    assert run_count("c", "d", "a b") == ([True, False, True], 3)
    assert run_count("d") == ([True], 3)
    assert run_count() == ([], 3)


@pytest.mark.parametrize(
    ("name", "packed"),
    [("byte_bpe_50k.tiktoken", True), ("byte_bpe_multi_50k.tiktoken", False)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, packed):
    rng = random.Random(4)
    fragments = [*"aaeth '.!1\n\t", "  ", "'ll", "ß", "́", "٣", "　", "�", "<unk>", "𝔘"]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    mixed_script_text = " a".join(
        map(chr, [*range(0x530), *range(0x2000, 0x2065), *range(0x4E00, 0x4F00)])
    )
    rows = with_edge_case_rows(
        [generate_text(1, 500), mixed_script_text, *random_texts]
    )
    bpe = ByteBpe.load(tokenizer_file(name))
    encode = library_encoder(name)

    def make_expected_row(doc_id, text):
        ids = encode(text)
        stored_ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        return doc_id, len(ids), stored_ids, text.encode()

    assert_same_rows(
        decode_tokens(encode_texts(make_documents_df(spark, rows), bpe, packed), bpe),
        [make_expected_row(doc_id, text or "") for doc_id, text in rows],
    )


def test_pretokenization_matches_tiktoken_for_every_character(spark):
    name = "byte_bpe_50k.tiktoken"
    # Unicode planes 0-3 contain all letters and digits. "'s" stays a single token only after those.
    samples = [
        f"{chr(code_point)}'s "
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = list(enumerate(map("".join, batched(samples, 256))))
    encoded_df = encode_texts(
        make_documents_df(spark, rows), ByteBpe.load(tokenizer_file(name))
    )
    ids_by_doc = dict(encoded_df.select("doc_id", "token_ids").collect())
    encode = library_encoder(name)
    assert [doc_id for doc_id, text in rows if ids_by_doc[doc_id] != encode(text)] == []


def test_handles_vocabulary_gaps_and_tokens_unreachable_by_merges(spark):
    bpe = ByteBpe.of(
        {**{bytes([byte]): byte for byte in range(256)}, b"aa": 300, b"xyz": 400}
    )
    encoded_df = encode_texts(make_documents_df(spark, [(1, "xyz aaa")]), bpe)
    assert collect_rows(encoded_df) == [(1, 4, [400, 32, 300, 97])]
    assert collect_rows(
        encode_texts(make_documents_df(spark, [(1, None)]), bpe, packed=True)
    ) == [(1, 0, b"")]
    assert (
        collect_rows(
            decode_tokens(encode_texts(make_documents_df(spark, []), bpe), bpe)
        )
        == []
    )
    rows = [(None, 1), ([300, 299, None], 2)]
    ids_df = spark.createDataFrame(rows, "token_ids array<int>, decoded int")
    assert collect_rows(decode_tokens(ids_df, bpe).select("decoded")) == [
        (b"",),
        ("aa��".encode(),),
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.of({b"a": 0})
