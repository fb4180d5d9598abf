"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return documents, with
`n_chars` updated wherever the text changes. Every stage processes texts of any length without
truncation and returns no rows for empty input. Extra columns never cause name collisions: packing
ignores them, and the other stages pass them through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from leadledger.llm.decontamination import decontaminate
from leadledger.llm.jaccard_join import drop_near_duplicates
from leadledger.llm.quality_rules import STANDARD_POLICY, evaluate_rules
from leadledger.llm.queries import pack_for_training
from leadledger.llm.secret_scan import scan_secrets
from leadledger.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the standard quality policy, including null and empty texts.

    Rows are evaluated independently, so duplicates and rows with a null id are kept if they pass.
    """
    return (
        evaluate_rules(_nest_row(docs))
        .where(STANDARD_POLICY.keeps())
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster.

    Null and empty texts never count as duplicates, and rows with a null id are kept. Among rows
    that share an id, the one whose text sorts last is kept.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each text and drop documents that are mostly contaminated.

    Null and empty texts are unchanged. Rows are processed independently, including duplicates and
    rows with a null id.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _unnest_with_text(
        decontaminate(_nest_row(docs), benchmark).where("kept"), "clean_text"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a mask, merging overlapping secrets into one.

    All rows are kept, including duplicates and null ids. Null and empty texts are unchanged.
    """
    return _unnest_with_text(scan_secrets(_nest_row(docs)), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences.

    A null or empty text yields only the end-of-document token. Every row is packed, including
    duplicates and rows with a null id.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select the text plus the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))


def _unnest_with_text(nested_df: DataFrame, text_col: str) -> DataFrame:
    document = col("document").withField("text", col(text_col))
    if "n_chars" in nested_df.schema["document"].dataType.names:
        is_changed = col(text_col) != col("text")
        length = when(is_changed, F.length(text_col)).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", length)
    return nested_df.select(document.alias("document")).select("document.*")
