"""Small test corpora. All texts are synthetic, including the junk and the license statements."""

import random
import re
import string

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "digest",
    "shard",
    "size",
    "keys",
    "block",
    "count",
    "n_tokens",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "Word",
    "ÉCOLE école   ▁ \x00 \x1c\x85 日本語 🙂",
    "<s> </s> <|endoftext|> it's  they'LL   ",
    "1 2 3 ...",
    "x" * 20_000,
    "a b " * 30_000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def generate_text(seed, num_words, alphabet="etaonsh"):
    """Generate text from a skewed vocabulary in which each word has one likely successor."""
    rng = random.Random(alphabet)
    vocabulary = ["".join(rng.choices(alphabet, k=2 + n % 6)) for n in range(400)]
    rng.seed(seed)
    word_ids = [rng.randrange(400)]
    while len(word_ids) < num_words:
        sampled_id = int(400 ** rng.random())
        word_ids.append(
            (7 * word_ids[-1] + 1) % 400 if rng.random() < 0.4 else sampled_id
        )
    return " ".join(vocabulary[word_id] for word_id in word_ids)


def with_edge_case_rows(texts):
    """Return ``(doc_id, text)`` rows for ``texts``, plus edge cases, a duplicate and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id")]


def make_documents_df(spark, rows, lang="en"):
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (
            doc_id,
            text,
            *(row_lang or [lang]),
            f"src{len(text) % 3}" if text else None,
            len(text or ""),
        )
        for doc_id, text, *row_lang in rows
    ]
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
