"""Test the learned rank index, and compare fill-in-the-middle output with a slicing-based reference."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.fill_in_middle import InfillingRule, fill_in_middle, restore_text
from leadledger.llm.rank_index import MAX_SEGMENT_LENGTH, RankIndex
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)^\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_infilling(doc_id, text, rule):
    """Return the expected unit count, form, prefix length, middle length and output."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[rule.unit], text)
    digest = hashlib.sha256(f"{rule.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in rule.marks)
    if doc_id is None or not text or has_sentinel or draws[2] % 100 >= rule.percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = rule.marks
    if draws[3] % 100 < rule.suffix_first_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


@given(
    st.lists(st.tuples(st.integers(0, 100_000), st.integers(1, 700)), max_size=12),
    st.sampled_from([0, 1, 31, 127]),
)
@settings(deadline=None, max_examples=150)
def test_predictions_stay_within_error_bound_and_select_is_exact(runs, max_error):
    offsets = np.cumsum(
        [step for step, count in runs for _ in range(count)], dtype=np.int64
    )
    index = RankIndex.fit(offsets, max_error)
    ranks = np.arange(len(offsets))
    assert np.abs(index.predict(ranks) - offsets).max(initial=0) <= max_error
    assert index.select(ranks).tolist() == offsets.tolist()


def test_segment_count_is_small_for_uniform_and_mixed_character_widths():
    assert len(RankIndex.fit(np.arange(8 * MAX_SEGMENT_LENGTH) * 3).slopes) == 8
    widths = np.repeat(
        [1, 3], [4 * MAX_SEGMENT_LENGTH + 333, 4 * MAX_SEGMENT_LENGTH - 333]
    )
    assert 8 < len(RankIndex.fit(np.cumsum(widths)).slopes) < 16


@pytest.mark.parametrize(
    "rule",
    [
        InfillingRule(),
        InfillingRule(seed=7, unit="word", suffix_first_percent=50, index_error=0),
        InfillingRule(
            unit="line", prefix_mark="«pre»", suffix_mark="«suffix»", middle_mark="§"
        ),
    ],
    ids=lambda rule: rule.unit,
)
def test_splits_match_reference_and_text_round_trips(spark, rule):
    texts = [
        *EDGE_CASE_TEXTS,
        "has <S> and § in it",
        "<<P<M",
        "P>S>M><",
        "😀" * 3000 + "a" * 3000,
    ] * 12
    texts += [
        "\n".join(" ".join(random_words(line, 9)) + " 世界" for line in range(8000))
    ] * 3
    rows = [
        *enumerate(texts, -30),
        (5, texts[35]),
        (None, "no id"),
        (2**63 - 1, "last of all"),
    ]
    result_df = fill_in_middle(
        documents(spark, rows, "output", "FORM", "n_units", "first"), rule
    )
    assert "Exchange" not in physical_plan(result_df) and len(result_df.columns) == 8
    columns = [
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        "first",
    ]
    expected = [
        (n, *reference_infilling(n, text, rule), "own", text or "") for n, text in rows
    ]
    assert_rows_equal(result_df.select(*columns, restore_text(rule=rule)), expected)
    assert (
        min(
            Counter(row[2] for row in expected)[form]
            for form in ("plain", "psm", "spm")
        )
        > 5
    )


def test_handles_empty_input_and_rejects_overlapping_sentinels(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()
    for sentinel in ("<S>", "", "@@", "x<", "<S>>"):
        with pytest.raises(ValueError, match="overlap"):
            InfillingRule(prefix_mark=sentinel)
