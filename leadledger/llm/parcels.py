"""Shuffle small per-token records as compressed binary blocks, called parcels.

As individual rows, these records would be several times larger than the source text. Spark's ALS
groups its ratings into blocks for the same reason. A block is an int64 matrix with one column per
record. Its first row holds each record's shard id, and its second compresses best when ascending.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leadledger.llm.arrays import splitmix64, find_runs
from leadledger.llm.tasks import Batches, repartition_by_index, map_batches

PARCEL_SCHEMA = "shard int, parcel binary"
FAN_OUT = 1024
BLOCK_RECORDS = 1 << 19

Record = TypeVar("Record", bound=tuple)

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def scatter(
    df: DataFrame,
    generate_blocks: Callable[[Batches], Iterable[np.ndarray]],
    n_shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Generate blocks from each partition and split them by shard into PARCEL_SCHEMA rows.

    A block is split at most `fan_out` ways, so parcels stay large regardless of the shard count.
    With more shards than that, blocks are split by shard range, then shuffled and split again.
    """
    stride = 1
    while stride * fan_out < n_shards:
        stride *= fan_out
    parcels = map_batches(df, partial(_split, generate_blocks, stride), PARCEL_SCHEMA)
    while stride > 1:
        stride //= fan_out
        rebalanced = parcels.hint("rebalance", "shard").sortWithinPartitions("shard")
        parcels = map_batches(
            rebalanced, partial(_split, _unpack_shard_blocks, stride), PARCEL_SCHEMA
        )
    return parcels


def build_sharded_block(
    shard_ids: np.ndarray | int, fields: Iterable[np.ndarray]
) -> np.ndarray:
    """Stack the records' shard ids and field arrays into a block."""
    first, *rest = fields
    return np.vstack([np.broadcast_to(shard_ids, len(first)), first, *rest])


def unpack_records(parcels: Iterable[bytes], record_type: type[Record]) -> Record:
    """Unpack parcels into a single named tuple with one array per field."""
    empty_block = np.empty((1 + len(record_type._fields), 0), np.int64)
    return record_type(*np.hstack([empty_block, *map(unpack, parcels)])[1:])


def forward(df: DataFrame, column: str, n_shards: int) -> DataFrame:
    """Scatter the packed blocks in `column` by their records' shard ids."""
    return scatter(df.select(column).dropna(), each_block, n_shards)


def each_block(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the unpacked block for each parcel in the first column."""
    return (unpack(parcel.as_py()) for batch in batches for parcel in batch[0])


def cogroup_by_shard(n_shards: int, *dfs: DataFrame) -> DataFrame:
    """Co-partition PARCEL_SCHEMA DataFrames by shard, keeping argument order within each shard."""
    tagged = (
        df.select("shard", "parcel", lit(i).alias("turn")) for i, df in enumerate(dfs)
    )
    return repartition_by_index(
        reduce(lambda left, right: left.union(right), tagged), "shard", n_shards, "turn"
    )


def iter_cogroups(batches: Batches, n_inputs: int) -> Iterator[tuple]:
    """Yield each cogrouped shard with its parcels from each input.

    The last input is streamed rather than buffered in memory.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, group in groupby(rows, itemgetter(0)):
        buffered = [[] for _ in range(n_inputs - 1)]
        streamed = []
        for _, parcel, input_index in group:
            if input_index == n_inputs - 1:
                streamed = chain([parcel], map(itemgetter(1), group))
                break
            buffered[input_index].append(parcel)
        yield shard, *buffered, streamed


def shard_of(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit keys uniformly to shard ids in [0, `n_shards`)."""
    return (splitmix64(keys) >> 33).view(np.int64) * n_shards >> 31


def iter_shard_records(batches: Batches) -> Iterator[np.ndarray]:
    """Yield all of each shard's records as one block, from PARCEL_SCHEMA rows sorted by shard."""
    for parcels in iter_parcels_by_shard(batches):
        yield np.concatenate([unpack(parcel) for parcel in parcels], axis=1)


def iter_parcels_by_shard(batches: Batches) -> Iterator[Iterator[bytes]]:
    """Yield a lazy iterator over each shard's parcels, without buffering them all."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["parcel"].to_pylist())
    )
    for _, group in groupby(rows, itemgetter(0)):
        yield map(itemgetter(1), group)


def iter_record_blocks(
    parcels: Iterable[bytes], block_size: int = BLOCK_RECORDS
) -> Iterator[np.ndarray]:
    """Unpack parcels into blocks of about `block_size` records, grouped by field count."""
    buffers, sizes = defaultdict(list), Counter()
    for block in map(unpack, parcels):
        n_fields, n_records = block.shape
        buffers[n_fields].append(block)
        sizes[n_fields] += n_records
        if sizes[n_fields] >= block_size:
            del sizes[n_fields]
            yield np.hstack(buffers.pop(n_fields))
    yield from map(np.hstack, buffers.values())


def pack(records: np.ndarray) -> bytes:
    """Compress a block by byte plane, delta-encoding the first two rows."""
    n_fields, n_records = records.shape
    values = np.array(records, "<i8", order="C")
    values[:2, 1:] = np.diff(values[:2])
    used_bits = np.bitwise_or.reduce(values, axis=1)
    planes = _to_byte_planes(values)[used_bits.view(np.uint8).reshape(n_fields, 8) != 0]
    stream = _COMPRESSOR.compressobj(planes.size)
    parts = [np.array([n_fields, n_records], "<i8"), used_bits]
    for plane in planes:
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a parcel created by `pack` back into its block."""
    n_fields, n_records = np.frombuffer(parcel, "<i8", 2).tolist()
    plane_mask = (
        np.frombuffer(parcel, np.uint8, 8 * n_fields, 16).reshape(n_fields, 8) != 0
    )
    planes = np.frombuffer(
        _DECOMPRESSOR.decompress(parcel[16 + 8 * n_fields :]), np.uint8
    )
    values = np.zeros((n_fields, n_records), "<i8")
    _to_byte_planes(values)[plane_mask] = planes.reshape(
        np.count_nonzero(plane_mask), n_records
    )
    np.cumsum(values[:2], axis=1, out=values[:2])
    return values


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)


def _split(generate_blocks: Callable, stride: int, batches: Batches) -> Iterator[tuple]:
    for records in generate_blocks(batches):
        if records.size:
            targets = records[0] // stride
            order = np.argsort(
                (targets - targets.min()).astype(np.uint16), kind="stable"
            )
            starts, _ = find_runs(targets[order])
            parts = np.split(records.take(order, axis=1), starts[1:], axis=1)
            yield targets[order[starts]], [pack(part) for part in parts]


def _unpack_shard_blocks(batches: Batches) -> Iterator[np.ndarray]:
    for parcels in iter_parcels_by_shard(batches):
        yield from iter_record_blocks(parcels)
