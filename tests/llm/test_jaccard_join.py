"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData

from leadledger.llm import jaccard_join, shingle_index
from leadledger.llm.arrays import splitmix64
from leadledger.llm.jaccard_join import (
    JaccardJoin,
    JoinSettings,
    build_bitmap,
    drop_near_duplicates,
    fold_bitmap,
)
from tests.compare import assert_rows_equal, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    words_of,
)


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(shingles):
    return [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]


def reference_connected_components(doc_ids, links):
    labels = {doc_id: doc_id for doc_id in doc_ids}
    for a, b, *_ in links:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


def make_mixed_corpus():
    """Build clusters around the similarity threshold, a transitive chain, duplicates and boilerplate."""
    rng = random.Random(5)
    boilerplate = random_words("passage", 40)
    texts = []
    for cluster in range(25):
        original = random_words(cluster, rng.choice([8, 30, 60, 120, 400]))
        original += boilerplate if cluster % 2 else []
        for member in range(rng.choice([1, 2, 3, 25])):
            variant = replace_random_words(
                original, f"{cluster}m{member}", rng.randint(0, len(original) // 35)
            )
            texts.append(variant[: len(variant) - rng.randint(0, len(variant) // 5)])
    chain = random_words("chain", 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [random_words(f"dense{seed}", 60, vocabulary=2) for seed in range(40)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\twords"]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("tiny_limits", [False, True])
def test_links_counts_and_components_match_brute_force(spark, monkeypatch, tiny_limits):
    if tiny_limits:
        monkeypatch.setattr(shingle_index, "SHARD_SHINGLES", 2000)
        monkeypatch.setattr(shingle_index, "FREQUENT_DOCUMENTS", 20)
    texts = make_mixed_corpus()
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    links = brute_force_similar_pairs(shingles)
    labels = reference_connected_components(shingles, links)
    duplicate_ids = {b for _, b, intersection, union in links if intersection == union}

    join_settings = (
        JoinSettings(tile_side=4, crowded_bucket=3) if tiny_limits else JoinSettings()
    )
    join = JaccardJoin(
        documents(spark, texts.items(), "bucket", "n_shingles"), join_settings
    )
    assert_rows_equal(
        join.components().select("doc_id", "n_shingles", "component_id"),
        [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles],
    )
    assert_rows_equal(
        join.links(), [link for link in links if not duplicate_ids & set(link[:2])]
    )
    assert_rows_equal(
        join.link_counts().select("doc_id", "n_links"),
        [(doc_id, sum(doc_id in link[:2] for link in links)) for doc_id in shingles],
    )


def test_uses_inclusive_threshold_and_handles_nulls_and_duplicate_ids(spark):
    words_a = random_words(1, 104)
    words_b = random_words(2, 104)
    long_words = random_words(3, 150_000)
    rows = {
        1: words_a,
        2: words_a[:84],
        3: words_b,
        4: words_b[:83],
        5: long_words,
        6: replace_random_words(long_words, 0, 2000),
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in rows.items()]
    rows += [rows[0], (1, "a lesser text"), (None, rows[0][1]), (7, None), (8, None)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "component_id"))
    assert collect_sorted(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "own") for doc_id in (None, 1, 3, 4, 5, 7, 8)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original = random_words("hot", 150)
    original_verify = JaccardJoin._verified
    pair_counts = []

    def verify_spy(self, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    rows = [
        (doc_id, " ".join(replace_random_words(original, doc_id, 1)))
        for doc_id in range(1500)
    ]
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(pair_counts) < 5 * 1500


def test_connected_components_does_not_collect_links_into_one_task(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("links were gathered in one place")

    for method_name in ("applyInArrow", "applyInPandas"):
        monkeypatch.setattr(GroupedData, method_name, fail_if_called)
    pairs = [*((n, n + 1) for n in range(-3, 12)), (20, 100)]
    labels_df = jaccard_join.connected_components(
        spark.createDataFrame(pairs, "left long, right long")
    )
    assert_rows_equal(
        labels_df, [*((n, -3) for n in range(-3, 13)), (20, 20), (100, 20)]
    )


def test_boilerplate_shared_by_all_documents_creates_no_buckets(spark):
    boilerplate = random_words("everywhere", 60)
    rows = [
        (doc_id, " ".join(random_words(doc_id, 40) + boilerplate))
        for doc_id in range(300)
    ]
    assert shingle_index.build_shingle_index(
        documents(spark, rows), 5, 80
    ).buckets.isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


@given(*[st.sets(st.integers(0, 300), min_size=1)] * 2)
@settings(deadline=None)
def test_bitmap_hamming_distance_is_at_most_symmetric_difference_size(
    left_set, right_set
):
    bitmaps = [
        build_bitmap(splitmix64(np.array(list(members))))
        for members in (left_set, right_set)
    ]
    left, right = (fold_bitmap(bitmap, min(map(len, bitmaps))) for bitmap in bitmaps)
    assert np.bitwise_count(left ^ right).sum() <= len(left_set ^ right_set)
