"""Tables bucketed by tenant and label so they can be aggregated without a shuffle.

Spark only tracks bucketing in its catalog, so each directory is registered under a temporary table
name while it is written or opened. This needs no metastore and leaves no catalog entries behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from leadledger.functions.text import or_empty
from leadledger.operators.joins import estimate_input_bytes, skew_join
from leadledger.sources.schemas import BUCKET_LABEL, BUCKET_SLICE
from leadledger.storage import files
from leadledger.storage.scratch import cached
from leadledger.storage.table import Table
from leadledger.storage.transport import repartition_packed

# A label with more rows than this in one load is salted into slices to spread it across buckets.
MAX_SLICE_ROWS = 1_000_000

# Inputs smaller than this fit in a single task, so skew detection is skipped.
MIN_SLICED_BYTES = 32 << 20

_BUCKET_KEY = ("tenant_id", BUCKET_LABEL, BUCKET_SLICE)


class BucketedTable(Table):
    """A table bucketed by tenant, BUCKET_LABEL and BUCKET_SLICE. Reads include the bucket columns.

    The bucket count is fixed to the session's shuffle partition count on the first write.
    """

    @property
    def columns(self) -> list[str]:
        return [*self.schema.names, BUCKET_LABEL, BUCKET_SLICE]

    def _save_rows(self, rows: DataFrame, load_id: int) -> None:
        num_buckets = self._bucket_count()
        label = or_empty(self.spec.bucket_label)
        path = files.qualified(self.spark, self._folder("rows", load_id))
        with _repartition_by_bucket(
            rows, label, num_buckets
        ) as bucketed_df, _temporary_table_name(self.spark) as name:
            output_df = bucketed_df.withColumns(
                {BUCKET_LABEL: label, "load": lit(load_id)}
            )
            writer = output_df.write.format("parquet")
            writer.bucketBy(num_buckets, *_BUCKET_KEY).saveAsTable(name, path=path)

    def _scan_rows(self, load_ids: list[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add(BUCKET_LABEL, "string")
        schema.add(BUCKET_SLICE, "integer").add("load", "integer")
        load_glob = "{" + ",".join(map(str, load_ids)) + "}"
        path_glob = files.qualified(self.spark, self._folder("rows", load_glob))
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
                OPTIONS (recursiveFileLookup true) LOCATION :folders
                CLUSTERED BY ({', '.join(_BUCKET_KEY)}) INTO {self._bucket_count()} BUCKETS""",
                {"folders": path_glob},
            )
            return self.spark.table(name)

    def _bucket_count(self) -> int:
        marker_dir = f"{self.path}/buckets"
        if not files.list_names(self.spark, marker_dir):
            num_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
            files.create_marker(self.spark, f"{marker_dir}/{num_buckets}")
        (num_buckets,) = files.list_names(self.spark, marker_dir)
        return int(num_buckets)


@contextmanager
def _repartition_by_bucket(
    rows: DataFrame, label: Column, num_buckets: int
) -> Iterator[DataFrame]:
    """Yield the rows with BUCKET_SLICE added, repartitioned to one partition per bucket.

    The salt includes the input partition ID, so even duplicate rows are spread across slices.
    """
    key = ("tenant_id", label, BUCKET_SLICE)
    if estimate_input_bytes(rows) < MIN_SLICED_BYTES:
        yield rows.withColumn(BUCKET_SLICE, lit(0)).repartition(num_buckets, *key)
        return
    num_slices = ceil(count("*") / MAX_SLICE_ROWS).cast("int").alias(BUCKET_SLICE)
    slice_id = coalesce(pmod("_salt", BUCKET_SLICE), lit(0)).alias(BUCKET_SLICE)
    with cached(rows):
        labelled = rows.withColumn(BUCKET_LABEL, label)
        hot_keys = (
            labelled.groupBy(*_BUCKET_KEY[:2])
            .agg(num_slices)
            .where(col(BUCKET_SLICE) > 1)
        )
        salted = labelled.withColumn("_salt", F.hash("*", spark_partition_id()))
        # Broadcast explicitly: Spark cannot infer there is at most one hot key per MAX_SLICE_ROWS rows.
        sliced = skew_join(salted, broadcast(hot_keys), _BUCKET_KEY[:2], "left").select(
            *rows.columns, slice_id
        )
        yield repartition_packed(
            sliced, num_buckets, pmod(F.hash(*key), lit(num_buckets))
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table without deleting its files."""
    name = f"leadledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
