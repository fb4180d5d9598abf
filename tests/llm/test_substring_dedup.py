"""Tests for compact windows and substring deduplication, against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm import passage_tiles, substring_dedup
from leadledger.llm.arrays import splitmix64, lengths_to_offsets
from leadledger.llm.compact_windows import (
    PassageRule,
    build_cartesian_nodes,
    find_covered_intervals,
    find_candidate_spans,
    find_similar_spans,
)
from leadledger.llm.substring_dedup import remove_repeated_passages
from leadledger.llm.words import TokenizedTexts
from tests.compare import measured_stages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_words,
    words_of,
)


def reference_duplicate_words(texts, ngram_size):
    """Map each document ID to the word positions covered by an n-gram also found in a lower ID."""
    seen, duplicates = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        duplicates[doc_id] = {
            pos for start in starts for pos in range(start, start + ngram_size)
        }
        seen.update(ngrams)
    return duplicates


def removed_words(row):
    words = re.finditer(r"[^\x20\x09-\x0D]+", row.text or "")
    return {
        i
        for i, word in enumerate(words)
        if any(start <= word.start() < end for start, end in row.spans)
    }


def make_overlapping_quotes():
    """Build partial quotes of a few passages, short ones first, so first occurrences are poor matches."""
    rng, texts = random.Random(11), []
    for i in range(300):
        words = random_words(f"own{i}", rng.randint(0, 60))
        for quote_index in range(rng.randint(0, 2)):
            passage = random_words(f"passage{rng.randrange(8)}", 160)
            start = rng.randrange(100)
            words += passage[start : start + rng.randint(20, 45 if i < 200 else 80)]
            words += random_words(f"after{i}q{quote_index}", rng.randint(10, 30))
        texts.append(" ".join(words))
    texts += [
        "la " * 500,
        "LA\n" * 70,
        "tick tock " * 200,
        "tock tick " * 30,
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(enumerate(texts, -20))


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 8)
)
@settings(deadline=None, max_examples=200)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = splitmix64(np.array([token for text in texts for token in text], np.int64))
    offsets = lengths_to_offsets(np.array(list(map(len, texts)), np.int64))
    _, lefts, nodes, rights = build_cartesian_nodes(hashes, offsets, width)
    for text_start, text_end in zip(offsets, offsets[1:]):
        for start in range(text_start, text_end):
            for end in range(start + width, text_end + 1):
                window_mask = (
                    (lefts <= start)
                    & (start <= nodes)
                    & (nodes < end)
                    & (end <= rights)
                )
                assert hashes[nodes[window_mask]].tolist() == [hashes[start:end].min()]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 9)), max_size=25
    ),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=200)
def test_interval_join_finds_exactly_the_positions_with_min_coverage(
    intervals, min_coverage
):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    result = find_covered_intervals(
        groups, np.stack([starts, *[starts + lengths] * 2]), min_coverage
    )
    covered = [
        (group, pos)
        for group, start, length in intervals
        for pos in range(start, start + length)
    ]
    expected = sorted(
        {point for point in covered if covered.count(point) >= min_coverage}
    )
    assert [
        (group, pos) for group, start, stop, _ in result.T for pos in range(start, stop)
    ] == expected


@pytest.mark.parametrize("percent", [80, 100])
def test_removes_all_exact_duplicates_and_keeps_unique_text(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 40_000)
    texts = make_overlapping_quotes()
    docs_df = documents(spark, texts.items()).repartition(4)
    result = collect_by_doc_id(
        remove_repeated_passages(docs_df, PassageRule(percent=percent))
    )
    must_remove = reference_duplicate_words(texts, 50)
    may_remove = reference_duplicate_words(texts, 50 if percent == 100 else 5)
    assert result.keys() == texts.keys() and sum(map(bool, must_remove.values())) > 15
    for doc_id, row in result.items():
        removed, words = removed_words(row), words_of(row.text)
        assert must_remove[doc_id] <= removed <= may_remove[doc_id]
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed))
        assert words_of(row.clean_text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert bool(removed) == bool(row.source_ids) and all(
            s < doc_id for s in row.source_ids
        )


def test_removes_near_duplicates_without_exact_match_and_keeps_dissimilar_text(spark):
    texts = {}
    for i in range(60):
        passage = random_words(f"near{i}", 280)
        for offset, edit_interval in ((0, 1000), (100, 48), (200, 12)):
            words = [
                f"x{offset}" if pos % edit_interval == edit_interval - 1 else w
                for pos, w in enumerate(passage)
            ]
            texts[offset + i] = " ".join(random_words(offset + i, 30) + words)
    assert not any(reference_duplicate_words(texts, 50).values())
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts.items()))
    )
    duplicate_ids = [doc_id for doc_id, row in result.items() if row.n_removed_words]
    assert len(duplicate_ids) >= 57 and all(
        result[doc_id].source_ids == [doc_id - 100] for doc_id in duplicate_ids
    )


def make_variant(doc_id, passage, changed_positions):
    words = [
        f"x{doc_id}" if pos in changed_positions else word
        for pos, word in enumerate(passage)
    ]
    return doc_id, " ".join(words)


def make_template_variants(count):
    return [
        (n, " ".join(replace_random_words(random_words("template", 100), n, 4)))
        for n in range(count)
    ]


def compute_shingles(texts):
    return TokenizedTexts.of(pa.array(texts)).shingles(5)


def test_earlier_non_matching_candidates_do_not_mask_near_duplicates(spark):
    distractors, pairs = [], []
    for i in range(60):
        passage = random_words(f"held{i}", 80)
        distractors += [make_variant(i, passage, (15, 38, 62))]
        distractors += [make_variant(100 + i, passage[: 45 + i % 3 * 10], ())]
        pairs += [
            make_variant(200 + i, passage, ()),
            make_variant(300 + i, passage, (40,)),
        ]
    baseline = collect_by_doc_id(remove_repeated_passages(documents(spark, pairs)))
    with_distractors = collect_by_doc_id(
        remove_repeated_passages(documents(spark, distractors + pairs))
    )
    duplicate_ids = range(300, 360)
    assert sum(baseline[n].n_removed_words > 0 for n in duplicate_ids) >= 57
    assert [
        n
        for n in duplicate_ids
        if not removed_words(baseline[n]) <= removed_words(with_distractors[n])
    ] == []


def test_long_passage_matches_when_no_min_length_window_does():
    passage = random_words("licence", 80)
    unrelated = " ".join(random_words("stray", 5))
    source = " ".join(passage)
    variant = make_variant(1, passage, (39, 40))[1]
    suffixes = [" ".join(["", *random_words(seed, 30), unrelated]) for seed in range(2)]
    cases = [
        (variant, source, variant),
        (variant + suffixes[0], source + suffixes[1], variant),
        # 48 of 60 shingles meets the similarity threshold; 47 of 59 does not.
        (
            short_variant := make_variant(1, passage[:58], (28, 29))[1],
            " ".join(passage[:58]),
            short_variant,
        ),
        (make_variant(1, passage[:57], (28, 29))[1], " ".join(passage[:57]), None),
        (make_variant(1, passage, (20, 39, 40, 60))[1], source, None),
        (" ".join(passage[:49]), source, None),
    ]
    targets, sources = (
        compute_shingles([case[side] for case in cases]) for side in (0, 1)
    )
    matches = []
    for first, last in find_similar_spans(targets, sources, PassageRule()).T:
        row = np.searchsorted(targets[1], first, "right") - 1
        words = cases[row][0].split()[
            first - targets[1][row] : last - targets[1][row] + 5
        ]
        matches.append((row, " ".join(words)))
    assert matches == [(row, case[2]) for row, case in enumerate(cases) if case[2]]
    assert not find_similar_spans(
        compute_shingles([source]), compute_shingles([unrelated]), PassageRule()
    ).size


@given(st.integers(0, 10**6))
@settings(deadline=None, max_examples=300)
def test_candidate_spans_from_shingle_superset_contain_all_similar_spans(seed):
    rng = random.Random(seed)
    source = random_words(seed, 300)
    variant = list(source)
    for edit in range(rng.randrange(8)):
        pos = rng.randrange(len(variant))
        variant[pos : pos + rng.randrange(4)] = random_words(
            f"edit{edit}", rng.choice([0, 1, 1, 12])
        )
    targets = compute_shingles([" ".join(variant)])
    sources = compute_shingles([" ".join(source)])
    shared_mask = np.isin(targets[0], sources[0]) | np.array(
        [rng.random() < 0.1 for _ in targets[0]]
    )
    candidate_spans = find_candidate_spans(shared_mask, targets[1], PassageRule()).T
    for first, last in find_similar_spans(targets, sources, PassageRule()).T:
        assert any(low <= first and last <= high for low, high in candidate_spans)


def test_near_duplicate_recall_against_brute_force_window_comparison(spark):
    rng, texts = random.Random(3), {}
    for doc_id in range(150):
        passage = replace_random_words(
            random_words(f"family{doc_id % 15}", 90), doc_id, rng.randint(1, 3)
        )
        texts[doc_id] = " ".join(random_words(doc_id, rng.randrange(20)) + passage)
    seen_windows, expected = [], {}
    for doc_id, text in texts.items():
        words = text.split()
        shingles = [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        doc_windows = [
            frozenset(shingles[i : i + 46]) for i in range(len(shingles) - 45)
        ]
        for i, window in enumerate(doc_windows):
            candidates = (
                other
                for other in seen_windows
                if {shingles[i], shingles[i + 45]} <= other
            )
            if any(
                5 * len(window & other) >= 4 * len(window | other)
                for other in candidates
            ):
                expected.setdefault(doc_id, set()).update(range(i, i + 50))
        seen_windows += doc_windows
    exact = reference_duplicate_words(texts, 50)
    near_only = {
        doc_id: words - exact[doc_id]
        for doc_id, words in expected.items()
        if words - exact[doc_id]
    }
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts.items()))
    )
    detected_count = sum(
        words <= removed_words(result[doc_id]) for doc_id, words in near_only.items()
    )
    assert len(near_only) > 80 and detected_count >= 0.95 * len(near_only)


def test_tiling_a_hot_key_does_not_change_removed_spans(spark, monkeypatch):
    rng = random.Random(8)
    rows = make_template_variants(150)
    for doc_id in range(150, 400):
        context = [
            random_words(rng.random(), 30) + random_words(rng.random(), 3, 4)
            for _ in range(2)
        ]
        shared = random_words("hot", 45 + doc_id % 2 * 25)
        rows.append((doc_id, " ".join(context[0] + shared + context[1][::-1])))
    docs_df = documents(
        spark, rows + [(1000 + doc_id, text) for doc_id, text in rows[::9]]
    )
    untiled = collect_by_doc_id(remove_repeated_passages(docs_df))
    monkeypatch.setattr(passage_tiles, "TILE_BYTES", 12_000)
    tiled = collect_by_doc_id(remove_repeated_passages(docs_df))
    assert {n: row.spans for n, row in tiled.items()} == {
        n: row.spans for n, row in untiled.items()
    }
    must_remove = reference_duplicate_words(
        {n: row.text for n, row in tiled.items()}, 50
    )
    assert all(must_remove[n] <= removed_words(row) for n, row in tiled.items())


def test_shuffle_records_scale_linearly_with_template_variants(spark):
    def count_shuffle_records(num_variants):
        docs_df = documents(spark, make_template_variants(num_variants))
        with measured_stages(spark) as stages:
            remove_repeated_passages(docs_df).collect()
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert 0 < count_shuffle_records(400) < 4.5 * count_shuffle_records(100)


def test_min_passage_length_and_edge_case_rows(spark):
    passage = random_words("edge", 50)
    long_text = " ".join(random_words("long", 120_000))
    rows = [
        (1, " ".join(passage * 2)),
        (2, "é " + " ".join(passage) + " z"),
        (4, long_text),
        (5, long_text),
    ]
    rows += [
        (3, " ".join(passage[:49]) + " y" * 9),
        (None, long_text),
        (2, "a lesser text"),
        rows[0],
    ]
    docs_df = documents(spark, rows, "spans", "n_words", "repeats", "doc", "exact")
    result = collect_by_doc_id(remove_repeated_passages(docs_df))
    removed_counts = {doc_id: row.n_removed_words for doc_id, row in result.items()}
    assert removed_counts == {1: 0, 2: 50, 3: 0, 4: 0, 5: 120_000, None: 0}
    assert (result[2].clean_text, result[2].repeats, result[5].clean_text) == (
        "é  z",
        "own",
        "",
    )
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
