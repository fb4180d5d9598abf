"""Skew-tolerant joins, with broadcast and partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
)

from leadledger.session import get_task_slots

# Maximum size of a lookup table that is broadcast to avoid shuffling a much larger table.
MAX_LOOKUP_BYTES = 128 << 20

# Input bytes per task when partitioning by tenant. Only the session's shuffle partition
# setting can raise the task count above the cap.
TENANT_TASK_BYTES = 4 << 20
MAX_TENANT_TASKS = 2000

# Spark's default size estimate for a table of unknown size.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join is ineligible whenever an
    aggregation on the same keys precedes or follows it. A null-safe join on nullable keys stays
    eligible because it is partitioned by expressions that no other operator shares. Spark still
    auto-broadcasts small sides. Pass the potentially skewed side as `left`; its keys are kept.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def estimated_size_bytes() -> Column:
    """Return an aggregate of the rows' total JSON size, which approximates their size in a join."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum `estimated_size_bytes` to broadcast, or -1 if broadcasts are disabled."""
    broadcast_enabled = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() >= 0
    )
    return MAX_LOOKUP_BYTES if broadcast_enabled else -1


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its measured size is within the threshold.

    Intended for the cheap-to-compute side of a join with a large table. AQE also measures this
    size, but only after it has shuffled both sides.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0 or fits_broadcast(df):
        return df
    (size_bytes,) = df.agg(estimated_size_bytes()).first()
    return broadcast(df) if size_bytes <= threshold else df


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total size of the tables that `df` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_by_tenant(rows: DataFrame) -> DataFrame:
    """Repartition by tenant, scaling the partition count with the input size.

    AQE would otherwise coalesce partitions by compressed size, producing tasks that are too large
    for the multiple downstream sorts.
    """
    if (
        not get_task_slots(rows.sparkSession) * TENANT_TASK_BYTES
        < estimate_input_bytes(rows)
        < _UNKNOWN_SIZE_BYTES
    ):
        return rows.repartition("tenant_id")
    return rows.repartition(estimate_partition_count(rows), "tenant_id")


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count that scales with input size, so each partition sorts in memory."""
    # With fewer than spark.sql.shuffle.partitions, the next join would shuffle the rows again.
    min_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimate_input_bytes(rows)
    num_tasks = (
        min(size // TENANT_TASK_BYTES, MAX_TENANT_TASKS)
        if size < _UNKNOWN_SIZE_BYTES
        else 0
    )
    return max(num_tasks, min_tasks)


def materialize_if_small(df: DataFrame) -> DataFrame:
    """Collect `df` to the driver to avoid recomputing it, if it would be broadcast anyway."""
    if not fits_broadcast(df):
        return df
    spark, jdf = df.sparkSession, df._jdf
    local_jdf = spark._jsparkSession.createDataFrame(jdf.collectAsList(), jdf.schema())
    return DataFrame(local_jdf, spark)


def filter_to_tenants(rows: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the rows whose `tenant_id` appears in `tenants`."""
    return skew_join(rows, tenants.select("tenant_id"), ["tenant_id"], "left_semi")
