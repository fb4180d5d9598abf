"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    to_json,
)

from leadledger.storage.scratch import materialize

MAX_BROADCAST_ROWS = 3_000_000
MAX_BROADCAST_BYTES = 64 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of the texts, plus 64 bytes per row so that empty texts count."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + 64
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each `doc_id`, and all rows with a null id.

    The check for duplicates shuffles only the ids.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    sort_key = struct("text", to_json(struct("*")))
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return materialize(
        deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit.

    This avoids shuffling the texts it is joined with. Larger tables use a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def broadcast_lists_if_small(df: DataFrame, column: str) -> DataFrame:
    """Materialize a table of ids and bigint arrays, adding a broadcast hint if it is small."""
    materialized = materialize(df)
    (total_bytes,) = materialized.agg(
        F.sum(size(column).cast("bigint") * 8 + 48)
    ).first()
    return (
        broadcast(materialized)
        if (total_bytes or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def filter_by_id(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, or all the others if `keep` is false."""
    ids_df = broadcast_if_small(materialize(ids.select("doc_id")))
    return docs.join(
        ids_df, docs["doc_id"] == ids_df["doc_id"], "semi" if keep else "anti"
    )
