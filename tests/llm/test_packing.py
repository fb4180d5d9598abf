"""Test that sequence packing preserves all tokens, fills sequences and solves subset sum optimally."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.encoding import resolve_tokenizer_path
from leadledger.llm.packing import (
    Piece,
    assemble_sequences,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
)
from leadledger.llm.queries import BYTE_TOKENIZER
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words
from tests.llm.test_tokens import library


def packed_lengths(lengths, capacity, max_slack):
    pieces = [Piece(doc_id, 0, n, np.zeros(n)) for doc_id, n in enumerate(lengths)]
    return [
        [len(p.ids) for p in sequence]
        for sequence in fill_sequences(pieces, capacity, max_slack)
    ]


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
@settings(deadline=None, max_examples=300)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    choices = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    assert all(selected[length] <= length_counts[length] for length in selected)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_finds_exact_fits_that_greedy_packing_misses():
    assert packed_lengths([5, 4, 4, 3, 2, 2], 10, 10) == [[5, 2, 3], [4, 2, 4]]


def test_splits_document_only_when_unused_capacity_exceeds_max_slack():
    assert packed_lengths([7, 7, 7], 10, 3) == [[7], [7], [7]]
    assert packed_lengths([7, 7, 7], 10, 2) == [[7, 3], [7, 3], [1]]


def test_packs_each_token_once_into_contiguous_full_sequences(spark):
    rng = random.Random(3)
    texts = [
        " ".join(random_words(seed, rng.randint(1, 70), 900)) for seed in range(400)
    ]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, " ".join(random_words("long", 20_000, 900))]
        )
    )
    docs_df = documents(spark, rows, "pool", "offset")
    options = {"end_id": 1, "capacity": 256, "max_slack": 2, "pool_bytes": 100_000}
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), **options
    )
    pieces = packed_df.collect()

    token_ids = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(token_ids[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*library(BYTE_TOKENIZER)(text or ""), 1] for doc_id, text in rows
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    pools = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert max(sequence_lengths.values()) == 256
    assert sum(length < 254 for length in sequence_lengths.values()) <= len(pools) > 1

    repacked_df = pack_documents(
        docs_df.repartition(5), resolve_tokenizer_path(BYTE_TOKENIZER), **options
    )
    assert_rows_equal(repacked_df, map(tuple, pieces))


def test_packs_null_and_duplicate_ids_and_pads_unless_length_is_power_of_two(spark):
    def collect_sequences(rows):
        pieces_df = pack_documents(
            documents(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER), 1, 8
        )
        sequences = assemble_sequences(pieces_df, pad_id=9, capacity=8).collect()
        return [
            (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
        ]

    assert collect_sequences([(None, "a"), (4, ""), (4, "")]) == [
        ([0, 2, 3], [64, 1, 1, 1])
    ]
    assert collect_sequences([(None, "a"), (4, None)]) == [
        ([0, 2], [64, 1, 1, 9, 9, 9, 9, 9])
    ]
    assert collect_sequences([]) == []


def test_pool_skewed_by_duplicate_rows_is_packed_in_batches(spark):
    docs_df = documents(spark, [(7, "a")] * 3000)
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), 1, 8, pool_bytes=400
    )
    assert_rows_equal(
        assemble_sequences(pieces_df, 0, 8).groupBy("n_tokens").count(), [(8, 750)]
    )
