"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from leadledger.storage import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the scratch root that is deleted when the application exits."""
    path = f"{get_scratch_root(spark)}/leadledger-{purpose}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a DataFrame that reads it back.

    Unlike a cache, the copy survives executor loss and gives the optimizer accurate size
    statistics, column pruning and a short plan. It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "scratch")
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by `materialize`. They must not be read again."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each action's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection on the driver, even though they are no longer
    needed once the result has been written.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit, making it safe to use in streaming jobs.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
