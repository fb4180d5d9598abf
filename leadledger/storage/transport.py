"""Repartition large, wide DataFrames as compressed Arrow batches.

A regular shuffle compresses row-oriented data, so raw rows end up several times their on-disk size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Pickle by value so executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task flushes its buffered batches once they reach this size.
_HELD_BYTES = 64 << 20


def repartition_packed(
    rows: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    """Repartition into `num_partitions` partitions, routing each row by its `partition_id`."""
    packed_df = rows.withColumn("_task", partition_id).mapInArrow(
        _pack_batches, "task int, parcel binary"
    )
    return packed_df.repartitionById(num_partitions, col("task")).mapInArrow(
        _unpack_batches, rows.schema
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _HELD_BYTES:
            yield from _serialize_by_partition(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _serialize_by_partition(buffer)


def _serialize_by_partition(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).combine_chunks().sort_by("_task")
    partition_ranges = np.unique(
        rows["_task"].to_numpy(), return_index=True, return_counts=True
    )
    rows = rows.drop_columns("_task")
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for partition_id, offset, length in zip(*partition_ranges):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows.slice(offset, length))
        columns = pa.array([partition_id], pa.int32()), pa.array(
            [sink.getvalue().to_pybytes()]
        )
        yield pa.record_batch(list(columns), names=["task", "parcel"])


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_py())
