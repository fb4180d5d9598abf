"""Test the suffix automaton and decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm import decontamination
from leadledger.llm.automaton import SuffixAutomaton
from leadledger.llm.decontamination import decontaminate
from leadledger.storage.scratch import materialize
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def find_ngram_matches(words, items, ngram_size):
    """Return (start, end, item_id) for each occurrence of a benchmark item's n-grams in `words`."""
    matches = set()
    for item_id, item_words in items:
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        starts = (i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams)
        matches |= {(i, i + size, item_id) for i in starts}
    return matches


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(1)


@given(st.lists(SEQUENCES, max_size=5), SEQUENCES, st.integers(1, 5))
@settings(deadline=None, max_examples=600)
def test_automaton_finds_all_ngrams_with_item_ids_and_match_lengths(
    items, words, ngram_size
):
    automaton = SuffixAutomaton(enumerate(items), ngram_size)
    hits = list(automaton.windows_in(words))
    actual = {
        (a, b, item_id)
        for a, b, state, _ in hits
        for item_id in automaton.items_of([state])
    }
    assert actual == find_ngram_matches(words, enumerate(items), ngram_size)
    for _, end, _, match_length in hits:
        match_starts = (
            a for a in range(end) if any(bytes(words[a:end]) in bytes(i) for i in items)
        )
        assert match_length == end - min(match_starts)


@pytest.mark.parametrize("max_bytes", [1 << 20, 2000])
def test_counts_match_brute_force_and_clean_text_has_no_matches(spark, max_bytes):
    rng = random.Random(2)
    items = [
        (n, random_words(f"item{n}", rng.choice([1, 3, 9, 10, 11, 40])))
        for n in range(20)
    ]
    items += [(20, items[5][1] + items[6][1]), (21, []), items[0]]
    texts = [*EDGE_CASE_TEXTS]
    for seed in range(150):
        words = random_words(seed, 100_000 if seed == 0 else rng.randint(0, 30))
        for _, item_words in rng.sample(items, rng.randint(0, 3)):
            words += item_words[rng.randint(0, 1) :] + random_words(
                rng.random(), rng.randint(0, 2)
            )
        texts.append(
            rng.choice([" ", ", ", "-\n"]).join(word.capitalize() for word in words)
        )

    benchmark_df = benchmark(
        spark, [(n, " ".join(words) or None) for n, words in items]
    )
    result_df = decontaminate(
        documents(spark, enumerate(texts)), benchmark_df, max_automaton_bytes=max_bytes
    )
    assert "Exchange" not in physical_plan(result_df)
    rows = collect_by_doc_id(result_df)
    assert (
        len(rows) == len(texts)
        and 40 < sum(row.n_hit > 0 for row in rows.values()) < 140
    )
    for row in rows.values():
        words = words_of(row.text, WORD_PATTERN)
        matches = find_ngram_matches(words, items, 10)
        hit_positions = {i for start, end, _ in matches for i in range(start, end)}
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted({item_id for _, _, item_id in matches})
        assert row.kept == (2 * len(hit_positions) <= len(words))
        clean_words = words_of(row.clean_text, WORD_PATTERN)
        assert [w for w in clean_words if w != "…"] == [
            w for n, w in enumerate(words) if n not in hit_positions
        ]
        assert (
            row.clean_text == row.text
            if not hit_positions
            else not find_ngram_matches(clean_words, items, 10)
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 3 << 20])
def test_sharded_automaton_gives_same_rows_without_materializing_text(
    spark, monkeypatch, broadcast_bytes
):
    items = [(n, " ".join(random_words(f"item{n}", 1 + n % 30))) for n in range(200)]
    texts = [
        " ".join([*random_words(n, 50), items[n][1], "é", items[-n][1]])
        for n in range(100)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[20]), (3, texts[3])]
    docs_df = documents(spark, rows, "digest", "matches", "spans")
    benchmark_df = benchmark(spark, items)
    expected = decontaminate(docs_df, benchmark_df).collect()
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "LANE_BYTES", 1000)
    limits = {"max_automaton_bytes": 5000, "max_broadcast_bytes": broadcast_bytes}
    result_df = decontaminate(docs_df, benchmark_df, **limits)
    assert sorted(result_df.collect(), key=repr) == sorted(expected, key=repr)
    assert materialized_dfs[0].count() == 10 and not any(
        "text" in df.columns for df in materialized_dfs
    )
    assert (
        physical_plan(result_df).partition("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


def test_uses_code_point_spans_and_handles_null_ids_duplicates_and_empty_input(spark):
    rows = [
        (None, "é👍 Red, fox! ok"),
        (1, "a red dog"),
        (1, "a red dog"),
        (2, "grey owl"),
    ]
    docs_df = documents(spark, rows, "spans", "item_ids", "kept")
    result_df = decontaminate(
        docs_df, benchmark(spark, [(7, "red fox"), (None, "Grey owl")])
    )
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "spans.start", "spans.end", "item_ids", "clean_text", "kept"
        ),
        [
            (None, [3], [11], [7], "é👍 […]! ok", True),
            *[(1, [], [], [], "a red dog", True)] * 2,
            (2, [0], [8], [], "[…]", False),
        ],
    )
    assert_rows_equal(
        decontaminate(docs_df, benchmark(spark, [])).select("doc_id", "clean_text"),
        rows,
    )
    assert decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
