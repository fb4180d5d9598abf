"""Compute row digests per tenant and month for change detection between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from leadledger.operators.joins import skew_join

TENANT_MONTH_KEY = ("tenant_id", "month")


def digest_by(
    df: DataFrame, keys: Sequence[str], *value_cols: Column | str
) -> DataFrame:
    """Compute a `digest` per key that changes when a row is inserted, deleted or updated.

    The digest is independent of row order and is partially aggregated before the shuffle.
    """
    hash_sum = F.sum(F.hash(*value_cols).cast("bigint"))
    return df.groupBy(*keys).agg(xxhash64(hash_sum, count("*")).alias("digest"))


def combine_digests(digests: DataFrame, *others: DataFrame) -> DataFrame:
    """Hash each digest with the matching digests in `others`, left joining on their key columns."""
    for other in others:
        join_keys = [name for name in other.columns if name != "digest"]
        joined = skew_join(
            digests, other.withColumnRenamed("digest", "other"), join_keys, "left"
        )
        digests = joined.withColumn("digest", xxhash64("digest", "other")).drop("other")
    return digests


def find_changed_keys(
    current: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return new, changed and deleted keys with their current digest (null if deleted)."""
    joined = current.join(
        stored.withColumnRenamed("digest", "stored"), list(keys), "full"
    )
    return joined.where(~col("digest").eqNullSafe(col("stored"))).drop("stored")
