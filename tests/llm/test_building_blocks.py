"""Tests for shingling, record packing and sharding, and the helpers shared across operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm import corpus, parcels
from leadledger.llm.tasks import with_computed_columns, slice_by_size
from leadledger.llm.words import TokenizedTexts
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import documents, words_of

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAbé \n\x00", "a" * 7, "a" * 31]), max_size=20).map(
        "".join
    ),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, max_examples=200)
def test_shingle_hashes_match_iff_shingles_match(texts):
    hashes, offsets = TokenizedTexts.of(
        pa.array(["ignored", *texts], pa.string())[1:]
    ).shingles(3)
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 3), max_size=20))
@settings(deadline=None)
def test_pack_unpack_round_trip(rows):
    records = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(parcels.unpack(parcels.pack(records)), records)


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_scatter_routes_records_to_correct_shard_for_any_fan_out(spark, fan_out):
    def generate_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.stack([ids % 20, ids])

    packed_rows = parcels.scatter(
        spark.range(0, 500, 1, 2), generate_records, 20, fan_out
    ).collect()
    records = [
        (row.shard, *pair)
        for row in packed_rows
        for pair in parcels.unpack(row.parcel).T
    ]
    assert_rows_equal(records, [(i % 20, i % 20, i) for i in range(500)])


def test_slice_by_size_balances_slices_and_isolates_oversized_items():
    slices = slice_by_size(np.cumsum([0, 4, 4, 4, 50, 0, 10]), 10)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_with_computed_columns_overwrites_conflicts_keeps_special_names_and_runs_udf_once_when_filtered(
    spark,
):
    def compute_lengths(texts):
        return [[len(text) for text in texts.to_pylist()]]

    docs = documents(spark, [(1, "ab"), (2, "")], "SIZE", "a.b", "two words")
    non_empty_df = with_computed_columns(
        docs, compute_lengths, "size int", "text"
    ).where("size > 0")
    assert non_empty_df.columns == ["doc_id", "text", "a.b", "two words", "size"]
    assert physical_plan(non_empty_df).count("ArrowEvalPython") == 1
    assert_rows_equal(non_empty_df, [(1, "ab", "own", "own", 2)])


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "x"),
        (None, "x"),
    ]
    deduplicated_df = corpus.deduplicate_by_id(documents(spark, rows, "row", "count"))
    assert deduplicated_df.columns == ["doc_id", "text", "row", "count"]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "b"), (2, None), (None, "x"), (None, "x")],
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_filter_by_id_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", limit)
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    ids = docs.where("doc_id < 3")
    assert_rows_equal(corpus.filter_by_id(docs, ids), [(1, "a"), (2, "b")])
    assert_rows_equal(
        corpus.filter_by_id(docs, ids, keep=False), [(3, "c"), (None, "d")]
    )
