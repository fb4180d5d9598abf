"""Tests for the predefined queries and the corpus pipeline, on sample tables and synthetic cases."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from leadledger.llm import queries, statements
from leadledger.llm.quality_rules import STANDARD_POLICY
from tests.compare import assert_rows_equal, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_words,
)
from tests.llm.test_tokens import library

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, kept string, document string, n_chars bigint"
)


def write_corpus(spark, data_dir, texts, benchmark_items):
    rows = [(doc_id, text, "own", "own", len(text or "")) for doc_id, text in texts]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id bigint, text string")
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.url_verdicts, statements.URL_VERDICTS),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.quality_verdicts, statements.QUALITY_VERDICTS),
        (queries.infilling_digests, statements.INFILLING_DIGESTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").to_view(name)
        expected = connection.execute(statement)
        result = query(spark, sample_dir)
        assert result.columns == [column[0] for column in expected.description]
        assert_rows_equal(result, expected.fetchall())


def test_standard_policy_matches_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("n_words >= 50")
    pairs = collect_sorted(verdicts_df.join(labels_df, "doc_id"), "kept", "quality")
    assert (
        sum(predicted == label for predicted, label in pairs) >= 0.99 * len(pairs) > 100
    )


def test_token_files_and_counts_match_reference_tokenizer(spark, sample_dir):
    docs_by_id = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    digests = collect_by_doc_id(queries.token_file_digests(spark, sample_dir))
    counts = collect_by_doc_id(queries.token_counts(spark, sample_dir))
    start = 0
    for doc_id in sorted(docs_by_id):
        ids = np.array(
            [*library(queries.WORD_TOKENIZER)(docs_by_id[doc_id].text), 2], "<u4"
        )
        assert tuple(digests[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        assert counts[doc_id].n_tokens == len(ids) - 1
        start += len(ids)


def test_packed_piece_checksums_match_reference_tokenizer(spark, sample_dir):
    docs_by_id = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    encode = library(queries.BYTE_TOKENIZER)
    ids_by_doc = {
        doc_id: np.array([*encode(row.text), 1], "<u4")
        for doc_id, row in docs_by_id.items()
    }
    packed_lengths = Counter()
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_repeated_passages_are_listed_with_their_sources(spark, tmp_path):
    passage = " ".join(random_words("shared", 60))
    data_dir = write_corpus(
        spark, tmp_path, [(1, passage), (2, f"é {passage} end"), (3, None)], []
    )
    assert collect_sorted(queries.repeated_passages(spark, data_dir)) == [
        (1, 60, 0, False, [], "", passage),
        (2, 62, 60, True, [1], f"2:{2 + len(passage)}", "é  end"),
        (3, 0, 0, False, [], "", None),
    ]


def test_ablations_count_documents_rejected_by_exactly_one_rule(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    single_failure_count = verdicts_df.where(
        f"bit_count(failed_rules & {STANDARD_POLICY.mask}) = 1"
    ).count()
    ablations = queries.quality_rule_ablations(spark, sample_dir).collect()
    regained_count = sum(
        row.n_regained
        for row in ablations
        if row.policy_version == STANDARD_POLICY.version
    )
    assert regained_count == single_failure_count > 0


def test_language_model_beats_unigram_baseline_on_held_out_split(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_digests_sort_item_ids_as_strings_and_spans_by_start(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    texts = [(1, f"red fox, token={'ab' * 8}"), (2, None)]
    data_dir = write_corpus(spark, tmp_path, texts, [(9, "red"), (10, "fox")])
    assert_rows_equal(
        queries.benchmark_overlap(spark, data_dir),
        [
            (1, 4, 2, 2, sha256("10,9"), True, "0:7", 1, True),
            (2, 0, 0, 0, sha256(""), False, "", 0, True),
        ],
    )
    spans = "assign:9:31,hex:15:31"
    assert_rows_equal(
        queries.secret_findings(spark, data_dir),
        [(1, 1, 0, 1, sha256(spans), spans), (2, 0, 0, 0, sha256(""), "")],
    )


def test_assignment_span_starts_and_sorts_at_key_offset(spark, tmp_path):
    # The keys are dummy values. One hex run ends in the first letter of 'apikey'.
    texts = [(1, f'👍 Passwd" : "AKIA{"Z" * 14}"'), (2, f"{'0' * 15}apikey={'f' * 16}")]
    spans1 = "assign:2:31,access:13:31"
    spans2 = "hex:0:16,assign:15:38,hex:22:38"
    findings_df = queries.secret_findings(
        spark, write_corpus(spark, tmp_path, texts, [])
    )
    assert_rows_equal(
        findings_df,
        [(1, 1, 1, 0, sha256(spans1), spans1), (2, 1, 0, 2, sha256(spans2), spans2)],
    )


def test_pipeline_applies_every_stage_before_packing(spark, tmp_path):
    unique_texts = [" ".join(random_words(seed, 200, 9000)) for seed in range(5)]
    item, long_item = (
        " ".join(random_words("item", count, 9000)) for count in (12, 80)
    )
    texts = [
        (0, unique_texts[0]),
        (0, unique_texts[0]),
        (1, unique_texts[0].replace(" ", "\n", 3)),
        (2, " ".join(replace_random_words(unique_texts[0].split(), 0, 2))),
        (3, "too short"),
        (4, None),
        (5, f"{unique_texts[1]} {item}."),
        (6, f"{long_item} and little else"),
        # The password is a dummy value, not a real credential.
        (7, f"{unique_texts[2]} password=correct-horse-battery"),
        (None, unique_texts[3]),
    ]
    expected = {
        0: unique_texts[0],
        5: f"{unique_texts[1]} […].",
        7: f"{unique_texts[2]} password=[SECRET]",
        None: unique_texts[3],
    }
    data_dir = write_corpus(spark, tmp_path, texts, [(1, item), (2, long_item)])

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == original_df.dtypes
    assert_rows_equal(
        docs_df,
        [(doc_id, text, "own", "own", len(text)) for doc_id, text in expected.items()],
    )

    lengths = Counter()
    for piece in corpus_pipeline.run(spark, data_dir).collect():
        lengths[piece.doc_id] += piece.length
    assert lengths == {
        doc_id: len(library(queries.BYTE_TOKENIZER)(text)) + 1
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    data_dir = write_corpus(spark, tmp_path, [], [(1, "no such words")])
    long_text = " ".join(random_words(0, 40_000, 9000))
    valid_rows = [
        (50, long_text),
        (51, " ".join(random_words(1, 200, 9000))),
        (None, " ".join(random_words(2, 200, 9000))),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *valid_rows, valid_rows[1]]
    conflicting_columns = [
        "kept",
        "document",
        "spans",
        "secrets",
        "clean_text",
        "n_words",
        "ids",
        "offset",
    ]
    result = stage(spark, documents(spark, rows, *conflicting_columns), data_dir)
    if name == "packing":
        expected_tokens = sum(
            len(library(queries.BYTE_TOKENIZER)(text or "")) + 1 for _, text in rows
        )
        assert result.groupBy().sum("length").first()[0] == expected_tokens
    else:
        expected_rows = {
            "quality_rules": [*valid_rows, valid_rows[1]],
            "jaccard_join": rows[:-1],
        }.get(name, rows)
        assert_rows_equal(
            result,
            [(*row, *["own"] * len(conflicting_columns)) for row in expected_rows],
        )
    assert stage(spark, documents(spark, [], *conflicting_columns), data_dir).isEmpty()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
