import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.folders import Folder
from lakeward.llm import jaccard
from lakeward.llm.arrays import mix64
from lakeward.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from lakeward.llm.parity_sketch import JaccardThreshold, sketch
from lakeward.operators.skew import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)


def reference_clusters(rows, shingle_size, threshold):
    """Return each row's id, shingle count, component id and link count by comparing all pairs."""

    def shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(spaced_words(text)) for _, text in rows]
    labels, link_counts = list(ids), [0] * len(rows)
    for a, b in combinations(
        (index for index, doc_id in enumerate(ids) if doc_id is not None), 2
    ):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
    return list(zip(ids, map(len, sets), labels, link_counts))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Generate copies above and below the threshold, an edit chain, and texts sharing a passage."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 90)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for group, num_words in enumerate((9, 20, 35, 66, 70, 130, 260)):
        original = generate_text(100 * seed + group, num_words)
        edit_counts = rng.choices(range(2 + num_words // 30), k=14)
        texts += [apply_random_edits(rng, original, count) for count in edit_counts]
    texts += [
        f"{generate_text(seed + 50, 100)} {generate_text(n, 2 + n % 30, 'xyz')}"
        for n in range(50)
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(1, 300)),
    st.sets(st.integers(1, 300), max_size=12),
    st.integers(0, 9),
)
def test_sketch_and_key_distances_are_bounded_by_symmetric_difference(
    members, toggled, band
):
    left, right = (
        mix64(np.array(list(s), np.uint64)) for s in (members, members ^ toggled)
    )
    threshold = JaccardThreshold.of(0.8)
    assert np.bitwise_count(
        sketch(left, band + 1) ^ sketch(right, band + 1)
    ).sum() <= len(toggled)
    assert (threshold.keys(left, band) != threshold.keys(right, band)).sum() <= len(
        toggled
    )


def test_matches_brute_force_on_edge_case_rows(spark):
    rows = with_edge_case_rows(make_near_duplicate_corpus(1))
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), 4, 0.85)
    assert_same_rows(
        clusters_df, [row[:3] for row in reference_clusters(rows, 4, 0.85)]
    )


def test_matches_brute_force_with_split_groups_and_broadcast_disabled(spark, setting):
    setting(SLICE_ROWS_SETTING, 60)
    setting(BROADCAST_ROWS_SETTING, 0)
    rows = with_edge_case_rows(make_near_duplicate_corpus(2))
    rows.append((None, rows[0][1]))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), tile_shingles=2000, count_links=True
    )
    assert_same_rows(clusters_df, reference_clusters(rows, 5, 0.8))


def test_links_pair_exactly_at_threshold_across_size_bands(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        make_text("a", 16),
        make_text("a", 20),
        make_text("b", 15),
        make_text("b", 19),
        make_text("c", 64),
        make_text("c", 80),
    ]
    df = make_documents_df(spark, enumerate(texts))
    deduplicated_df = drop_near_duplicates(
        df.union(df.filter("doc_id < 2")), shingle_words=1
    )
    assert_same_rows(deduplicated_df, collect_rows(df.filter("doc_id IN (0, 2, 3, 4)")))


def test_links_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    assignment_counts = []
    original_links = jaccard._TileVerifier._links

    def spy_links(verifier, assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_links(verifier, assignments_df)

    monkeypatch.setattr(jaccard._TileVerifier, "_links", spy_links)
    rng = random.Random(5)
    original = generate_text(5, 300)
    texts = [original] * 300 + [
        apply_random_edits(rng, original, 4) for _ in range(600)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), tile_shingles=10_000
    )
    assert collect_rows(clusters_df.select("component_id").distinct()) == [(0,)]
    assert sum(assignment_counts) < 700


def test_does_not_auto_broadcast_on_size_estimates(spark, setting, monkeypatch):
    setting(BROADCAST_ROWS_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "9m")
    plans = []
    original_save = Folder.save
    settings_before = spark.conf.getAll

    def spy_save(path, df, **metrics):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_save(path, df, **metrics)

    monkeypatch.setattr(Folder, "save", spy_save)
    rows = [(n, f"{generate_text(n // 3, 80)} w{n}") for n in range(9)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), count_links=True
    )
    assert_same_rows(clusters_df, reference_clusters(rows, 5, 0.8))
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
    assert spark.conf.getAll == settings_before


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_rows(
            cluster_near_duplicates(make_documents_df(spark, []), count_links=True)
        )
        == []
    )
