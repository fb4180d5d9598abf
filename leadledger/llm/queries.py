"""Queries that run each operator with production settings, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from leadledger.llm import quality_rules
from leadledger.llm.decontamination import decontaminate
from leadledger.llm.encoding import resolve_tokenizer_path
from leadledger.llm.fill_in_middle import fill_in_middle, restore_text
from leadledger.llm.jaccard_join import JaccardJoin
from leadledger.llm.language_model import PitmanYorModel
from leadledger.llm.packing import pack_documents
from leadledger.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from leadledger.llm.substring_dedup import remove_repeated_passages
from leadledger.llm.token_counts import count_tokens
from leadledger.llm.token_files import read_token_files, write_token_files
from leadledger.llm.url_filter import UrlRule, classify_urls
from leadledger.storage.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates."""
    components = JaccardJoin(_read_documents(spark, sf_dir)).components()
    return components.select("doc_id", "n_shingles", "component_id")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, sf_dir),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)
    terms = array_join(concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages repeated from earlier documents and return the clean text and removed spans."""
    return remove_repeated_passages(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed_words",
        (col("n_removed_words") > 0).alias("has_repeat"),
        "source_ids",
        _format_spans(col("spans"), "start", "end").alias("spans"),
        col("clean_text").alias("text"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matched items and the spans to remove."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    item_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return decontaminate(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
        "longest_match",
        "kept",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split."""
    docs = _read_documents(spark, sf_dir)
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    model = PitmanYorModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quality ledger and apply the standard policy to each document."""
    return quality_rules.apply_policy(_build_quality_ledger(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the documents and words each policy rule filters out, alone or with other rules."""
    return quality_rules.compute_ablations(_build_quality_ledger(spark, sf_dir))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secret_matches", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = [kind for kind, _, _ in SECRET_PATTERNS]
    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(
            _format_spans(filter_by_kind(*pattern_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secret_matches"), "kind", "start", "end").alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2048-token sequences."""
    return pack_for_training(_read_documents(spark, sf_dir)).drop("ids")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    counts = count_tokens(
        _read_documents(spark, sf_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and restored text."""
    return fill_in_middle(_read_documents(spark, sf_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with production settings and add a checksum of each piece's token ids."""
    pieces = pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def _build_quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = f"{create_scratch_folder(spark, 'quality')}/ledger"
    return quality_rules.write_ledger(_read_documents(spark, sf_dir), path)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize spans as a comma-separated string with colon-separated fields."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(formatted, ",")
