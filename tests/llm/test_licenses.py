from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.license_templates import TEMPLATES, Template
from lakeward.llm.licenses import scan_licenses
from lakeward.llm.patience import align
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def run_license_scan(spark, texts, **options):
    return (
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


@settings(deadline=None, database=None)
@given(st.text("abcd", max_size=20), st.text("abcd", max_size=20))
def test_alignment_is_maximal_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (k, m) in pairwise([(-1, -1), *pairs, (len(text), len(template))]):
        assert i < k and j < m and not set(text[i + 1 : k]) & set(template[j + 1 : m])
    assert len(align(text, text)) == len(text)


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_alignment_of_unique_words_is_longest_common_subsequence(text):
    increasing = (
        c for n in range(9) for c in combinations(text, n) if list(c) == sorted(c)
    )
    assert len(align(text, range(8))) == max(map(len, increasing))


def test_detects_every_template_with_correct_license_and_offsets(spark):
    prefix = f"É {generate_text(1, 30)}\n"
    suffix = f"\n{generate_text(2, 30)}"
    results = run_license_scan(
        spark, [prefix + template.text.upper() + suffix for template in TEMPLATES]
    )
    for template, row in zip(TEMPLATES, results, strict=True):
        (match,) = row.matches
        assert (row.license, row.coverage) == (template.license, 1.0)
        assert match.start == len(prefix.encode())
        assert match.end - match.start == len(template.text.rstrip("."))


def test_detects_edited_repeated_and_trailing_notices_but_not_scattered_words(spark):
    edited = MIT.replace("any person", "anybody at all").replace("merge,", "")
    scattered = " ".join(
        f"{word} {generate_text(n, 3)}" for n, word in enumerate(MIT.split())
    )
    trailing = f"{generate_text(3, 60_000)} Released under the MIT License. All rights reserved."
    texts = [
        edited,
        f"{edited}\n{MIT}",
        trailing,
        scattered,
        " ".join(MIT.split()[::-1]),
        MIT[:300],
    ]
    results = run_license_scan(spark, texts)
    assert [[match.license for match in row.matches] for row in results] == [
        ["MIT"],
        ["MIT", "MIT"],
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        *[[]] * 3,
    ]
    assert 0.9 < results[0].coverage < results[1].coverage == 1


def test_detects_common_license_name_variants(spark):
    # These notices are synthetic test data.
    notices = {
        "Apache License 2.0": "Apache-2.0",
        "Apache Licence v2": "Apache-2.0",
        "MIT License": "MIT",
        "GNU General Public License v3.0": "GPL-3.0",
        "GNU General Public License v2": "GPL-2.0",
        "GNU Lesser General Public License v2.1": "LGPL-2.1",
        "GNU Affero General Public License v3.0": "AGPL-3.0",
        "Released as GPLv3.": "GPL-3.0",
        "Mozilla Public License Version 2.0": "MPL-2.0",
        "3-clause BSD license": "BSD-3-Clause",
        "MIT runs an Apache 2.0 server": None,
        "See GPL section 3": None,
    }
    assert [row.license for row in run_license_scan(spark, notices)] == list(
        notices.values()
    )


def test_breaks_ties_by_license_name(spark):
    templates = [
        Template("B", "free to use"),
        Template("A", "Free, to use!"),
        Template("C", ""),
    ]
    assert (
        run_license_scan(spark, ["it is free to use"], templates=templates)[0].license
        == "A"
    )


def test_detects_no_license_in_edge_case_rows_or_empty_input(spark):
    rows = with_edge_case_rows(["the the the the license"])
    assert_same_rows(
        scan_licenses(make_documents_df(spark, rows)),
        [(i, None, 0, ()) for i, _ in rows],
    )
    assert run_license_scan(spark, []) == []
