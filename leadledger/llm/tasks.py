"""Helpers for running this package's Arrow functions on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadledger.llm.arrays import lengths_to_offsets
from leadledger.storage import files
from leadledger.storage.scratch import create_scratch_folder

BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]

_SESSIONS_WITH_PACKAGE: WeakSet = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply a generator to each partition. Each item it yields has one array or list per column."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def with_computed_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *input_cols: str | Column
) -> DataFrame:
    """Add the columns that `func` computes from `input_cols`, the first of which must be text.

    Only the input columns are serialized to Python, and `func` receives them batched by text size.
    """
    _ship_package(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def run(*arrays: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(
                func(*(array[row_slice] for array in arrays)), arrow_schema
            ).to_struct_array()
            for row_slice in _slice_by_text_size(arrays[:1])
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return with_struct_fields(
        df, arrow_udf(run, struct_type)(*input_cols), struct_type.names
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps arrays to a list of `return_type` values."""
    _ship_package(spark)
    (field,) = to_arrow_schema(StructType.fromDDL(f"result {return_type}"))

    def run(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), field.type)

    return arrow_udf(run, return_type)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    Uses the `inline` generator so filter pushdown cannot make Spark evaluate the struct twice.
    """
    conflicting_cols = [df[name] for name in df.columns if name.lower() in field_names]
    expanded_df = df.select("*", inline(F.array(struct_col)))
    return expanded_df.drop(*conflicting_cols) if conflicting_cols else expanded_df


def rebatch_by_text_size(
    batches: Batches, *columns: str, limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most `limit` bytes in `columns` (`text` by default).

    An oversized row gets its own batch. `limit` defaults to BATCH_BYTES.
    """
    for batch in batches:
        for row_slice in _slice_by_text_size(
            [batch[name] for name in columns or ["text"]], limit
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, key: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` to about `limit` bytes without splitting a group."""
    buffer, buffered_bytes = [], 0
    for batch in rebatch_by_text_size(batches, limit=limit):
        keys = batch[key].to_numpy()
        if buffered_bytes >= limit:
            group_end = int(np.searchsorted(keys, buffer[-1][key][-1].as_py(), "right"))
            if group_end < len(batch):
                yield pa.concat_batches([*buffer, batch[:group_end]])
                buffer = []
                buffered_bytes = 0
                batch = batch[group_end:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def repartition_by_index(
    df: DataFrame, index_col: str, num_groups: int, *sort_cols: str
) -> DataFrame:
    """Distribute groups indexed below `num_groups` evenly across partitions and sort each group."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, col(index_col)).sortWithinPartitions(
        index_col, *sort_cols
    )


def _slice_by_text_size(
    columns: Sequence[pa.Array], limit: int | None = None
) -> Iterator[slice]:
    row_sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns
    )
    return slice_by_size(lengths_to_offsets(row_sizes), limit or BATCH_BYTES)


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext so they do not need it installed."""
    if spark.sparkContext in _SESSIONS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was already distributed via --py-files.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        scratch_dir = create_scratch_folder(spark, "code")
        zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
        files.create_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _SESSIONS_WITH_PACKAGE.add(spark.sparkContext)
