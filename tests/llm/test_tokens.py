"""Tests for encoding, token counts and token files, against the reference tokenizer libraries."""

from __future__ import annotations

from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadledger.llm import encoding, simple8b
from leadledger.llm.encoding import Encoder, resolve_tokenizer_path
from leadledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from leadledger.llm.token_counts import count_tokens
from leadledger.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

PIECE_TOKENIZER = "piece_bpe_32k.model"
LONG_TEXT = " ".join(random_words("long", 30_000, vocabulary=500))
FRAGMENTS = [
    *"aZ1.,' \n\t\r\x1c\x85\xa0\u2003\u3000\u0301àΣİ世",
    "  ",
    "'s",
    "<|endoftext|>",
]


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def small_batch_encoder(name):
    return Encoder(resolve_tokenizer_path(name), batch_bytes=48)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_TOKENIZER])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_splitting_texts_preserves_token_ids(name, texts):
    encoder = small_batch_encoder(name)
    expected = list(map(library(name), texts))
    ids, offsets = encoder.ids(pa.array(texts, pa.string()), end_id=7)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*e, 7] for e in expected
    ]
    assert encoder.lengths(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_encoder_cache_eviction_preserves_ids_and_bounds_memory(monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_PIECES", 40)
    encoder = Encoder(resolve_tokenizer_path(WORD_TOKENIZER), batch_bytes=500)
    assert encoder.ids(pa.array([LONG_TEXT]))[0].tolist() == library(WORD_TOKENIZER)(
        LONG_TEXT
    )
    assert len(encoder._memory.ids) < 1000


def test_token_counts_match_reference_tokenizer_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a " * 2048, "a " * 2049]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    lengths = [len(library(WORD_TOKENIZER)(text or "")) for _, text in rows]
    assert {2048, 2049} < set(lengths) and "Exchange" not in physical_plan(counts_df)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        [
            (doc_id, len((text or "").encode()), n, n > 2048)
            for (doc_id, text), n in zip(rows, lengths)
        ],
    )
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.randoms(),
)
@settings(deadline=None, max_examples=200)
def test_simple8b_round_trips_any_id_range(segments, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    parts = [np_rng.integers(0, 1 << bits, count) for bits, count in segments]
    ids = np.concatenate([[2**32 - 1] * rng.choice([0, 1, 20]), *parts]).astype(
        np.uint32
    )
    encoded = simple8b.encode(ids)
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert np.array_equal(encoded.decode(), ids)
    assert np.array_equal(encoded.decode(start, stop), ids[start:stop])


def test_simple8b_packs_max_ids_per_word_and_escapes_outliers():
    ids = np.full(1020, 2, np.uint32)
    ids[500] = 4_000_000_000
    encoded = simple8b.encode(ids)
    assert encoded.escapes.tolist() == [4_000_000_000]
    assert (encoded.words >> 60).tolist() == [3] * 34
    assert encoded.words[0] == 3 << 60 | (1 << 60) - 1
    assert len(simple8b.encode(np.full(1024, 30_000, np.uint32)).words) == 256


def test_token_files_round_trip_rows_in_order_with_offsets(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(" ".join(random_words(seed, 90)) for seed in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "b tie"),
        (-5, "b tie"),
        *enumerate(texts),
    ]
    docs_df = documents(spark, reversed(rows), "content", "start")
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        ids_per_file=1500,
    )

    expected_ids = [[*library(WORD_TOKENIZER)(text or ""), 2] for _, text in rows]
    starts = accumulate(map(len, expected_ids), initial=0)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        [
            (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
            for (doc_id, _), start, token_ids in zip(rows, starts, expected_ids)
        ],
    )
    contents = [path.read_bytes() for path in sorted(tmp_path.glob("shards/part-*"))]
    stream = np.concatenate(
        [TokenFile.from_bytes(content).coded.decode() for content in contents]
    )
    assert len(contents) > 10 and stream.tolist() == [
        token for token_ids in expected_ids for token in token_ids
    ]
    with pytest.raises(ValueError, match="intact"):
        TokenFile.from_bytes(contents[0][:48] + b"12345678" + contents[0][56:])


def test_empty_input_writes_empty_dataset_and_overwrite_fails(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)
