"""Merge-on-read tables stored as append-only loads, with the latest upsert winning for each key.

Overwriting partitions in place cannot delete all rows for a key, and loses data if interrupted.
Instead, every write adds a directory, and existing files are never modified or deleted:

    rows/load=3/        the rows written by load 3
    replaces/load=3/    the keys whose earlier rows it replaces
    done/3.upsert.week  commit marker, written last; a load without one is ignored

Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from leadledger.operators.joins import broadcast_if_small, skew_join
from leadledger.storage import files

logger = logging.getLogger(__name__)

# Reads also scan superseded rows, so a table is fully compacted once its upserts exceed
# MAX_UPSERT_GROWTH times the size of its last full load, or once it has MAX_LOADS active loads.
# For append-only tables, only the recent small loads are compacted.
MAX_UPSERT_GROWTH = 2
MAX_LOADS = 64

# A load of kind "merge-7" contains the compacted rows of all preceding loads from load 7 onward.
_MERGE_PREFIX = "merge-"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class TableSpec:
    """A table's relative path, schema and upsert key.

    If `bucket_label` is set, rows are bucketed by tenant and that column.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ("tenant_id",)
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    bucket_label: str | None = None


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str


class Table:
    """A file-backed table that supports replace, append and upsert.

    Each write takes an optional label that acts as an idempotency key. A write whose label is
    already committed is skipped, so incremental jobs can be rerun without double counting.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)

    @property
    def columns(self) -> list[str]:
        """The column names returned when reading stored rows."""
        return self.schema.names

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._loads())

    def holds(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return bool(label) and _has_label(self._loads(), label)

    def last_label(self) -> str | None:
        """Return the label of the latest labelled commit, if any."""
        return next(
            (commit.label for commit in reversed(self._loads()) if commit.label), None
        )

    def folders(self) -> list[str]:
        """Return the data directories of active loads. All other committed loads can be expired."""
        return [
            self._folder("rows", commit.number)
            for commit in _active_commits(self._loads())
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows (empty if never written), isolated from later writes."""
        commits = _active_commits(self._loads())
        if not commits:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        rows = self._scan_rows([commit.number for commit in commits])
        upsert_ids = [commit.number for commit in commits if commit.kind == "upsert"]
        if upsert_ids:
            key = self.spec.key
            replaced_keys = self._scan(
                "replaces", upsert_ids, StructType([self.schema[k] for k in key])
            )
            latest_upserts = replaced_keys.groupBy(*key).agg(
                F.max("load").alias("replaced_by")
            )
            rows = skew_join(rows, broadcast_if_small(latest_upserts), key, "left")
            rows = rows.where(col("load") >= coalesce("replaced_by", lit(0)))
        return rows.select(*self.columns)

    def read_range(self, column: str, bounds_df: DataFrame) -> DataFrame:
        """Return the current rows where `column` is between its min and max in `bounds_df`.

        Loads are chronological, so filtering on a date or period column skips older files.
        """
        rows = self.read()
        if not self.exists():
            return rows
        min_value, max_value = bounds_df.agg(F.min(column), F.max(column)).first()
        return rows.where(col(column).between(min_value, max_value))

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's entire contents with `rows`."""
        if not self.holds(label):
            self._finish(self._write_rows(rows), "full", label)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        commits = self._loads()
        if not _has_label(commits, label):
            self._fold_if_due(_active_commits(commits))
            self._finish(self._write_rows(rows), "append", label)

    def upsert(
        self, rows: DataFrame, replacing: DataFrame | None = None, label: str = ""
    ) -> None:
        """Delete existing rows for the keys in `replacing` (default: `rows`), then insert `rows`.

        The cost scales with the new rows only; rows for other keys are not rewritten.
        """
        commits = self._loads()
        if not commits:
            self._finish(self._write_rows(rows), "full", label)
        elif not _has_label(commits, label):
            self._fold_if_due(_active_commits(commits))
            load_id = self._write_rows(rows)
            if replacing is None:
                replacing = self._scan_rows([load_id])
            keys = replacing.select(*self.spec.key).distinct()
            self._save(keys, self._folder("replaces", load_id))
            self._finish(load_id, "upsert", label)

    def _fold_if_due(self, commits: list[_Commit]) -> None:
        def get_size(commit: _Commit) -> int:
            return files.total_bytes(self.spark, self._folder("rows", commit.number))

        upsert_sizes = [
            get_size(commit) for commit in commits if commit.kind == "upsert"
        ]
        at_load_limit = len(commits) >= MAX_LOADS
        if upsert_sizes and (
            at_load_limit
            or sum(upsert_sizes) > MAX_UPSERT_GROWTH * get_size(commits[0])
        ):
            self.replace(self.read())
        elif at_load_limit:
            self._merge_recent([commit.number for commit in commits])

    def _merge_recent(self, load_ids: list[int]) -> None:
        """Compact recent loads, stopping at one that covers at least as many writes as they do combined.

        This tiered compaction rewrites older rows progressively less often.
        """
        write_counts = [
            load_id - previous_id for previous_id, load_id in pairwise([0, *load_ids])
        ]
        start = len(load_ids) - 2
        while start > 0 and write_counts[start - 1] < sum(write_counts[start:]):
            start -= 1
        merged_id = self._write_rows(self._scan_rows(load_ids[start:]))
        self._finish(merged_id, f"{_MERGE_PREFIX}{load_ids[start]}", "")

    def _loads(self) -> list[_Commit]:
        markers = (
            name.split(".", 2)
            for name in files.list_names(self.spark, f"{self.path}/done")
        )
        return sorted(
            _Commit(int(load_id), kind, unquote(label))
            for load_id, kind, label in markers
        )

    def _folder(self, part: str, load_id: int | str) -> str:
        return f"{self.path}/{part}/load={load_id}"

    def _scan(self, part: str, load_ids: list[int], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            [self._folder(part, load_id) for load_id in load_ids],
            format=self.spec.format,
            schema=StructType(list(schema)).add("load", "integer"),
            basePath=f"{self.path}/{part}",
            **_FORMAT_OPTIONS[self.spec.format],
        )

    def _save(
        self, df: DataFrame, output_dir: str, partition_by: tuple[str, ...] = ()
    ) -> None:
        writer = df.write.format(self.spec.format).options(
            **_FORMAT_OPTIONS[self.spec.format]
        )
        writer.partitionBy(*partition_by).save(output_dir)

    def _scan_rows(self, load_ids: list[int]) -> DataFrame:
        return self._scan("rows", load_ids, self.schema)

    def _save_rows(self, rows: DataFrame, load_id: int) -> None:
        self._save(rows, self._folder("rows", load_id), self.spec.partition_by)

    def _write_rows(self, rows: DataFrame) -> int:
        # IDs of uncommitted loads are not reused, so a retry never collides with their files.
        load_dirs = files.list_names(self.spark, f"{self.path}/rows")
        load_id = 1 + max(
            (int(name.removeprefix("load=")) for name in load_dirs), default=0
        )
        self._save_rows(rows.to(self.schema), load_id)
        return load_id

    def _finish(self, load_id: int, kind: str, label: str) -> None:
        marker = f"{load_id}.{kind}.{quote(label, safe='')}"
        files.create_marker(self.spark, f"{self.path}/done/{marker}")
        logger.info("finished %s load %d of %s", kind, load_id, self.path)


def _has_label(commits: list[_Commit], label: str) -> bool:
    return bool(label) and any(commit.label == label for commit in commits)


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later full load or compaction."""
    active: list[_Commit] = []
    for commit in commits:
        if commit.kind == "full":
            active = []
        elif commit.kind.startswith(_MERGE_PREFIX):
            active = [
                prior
                for prior in active
                if prior.number < int(commit.kind[len(_MERGE_PREFIX) :])
            ]
        active.append(commit)
    return active
