"""A directory of output tables, with one snapshot subdirectory per run date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import SparkSession

from leadledger.storage import files
from leadledger.storage.buckets import BucketedTable
from leadledger.storage.scratch import create_scratch_folder
from leadledger.storage.table import Table, TableSpec

_RUN_PARTITION_PREFIX = "run_date="

# Sentinel date that precedes every run, so its snapshot is always empty.
EPOCH_DATE = date(1970, 1, 1)


class Warehouse:
    """The tables under a root directory. Defaults to a temporary directory deleted on exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by `spec`."""
        table_cls = BucketedTable if spec.bucket_label else Table
        return table_cls(self.spark, f"{self.root}/{spec.name}", spec)

    def section(self, subdir: str) -> Warehouse:
        """Return a warehouse rooted at the given subdirectory."""
        return Warehouse(self.spark, f"{self.root}/{subdir}")

    def snapshot(self, run_date: date) -> Warehouse:
        """Return the snapshot for a run date. Writes to it do not affect other dates."""
        return self.section(f"snapshots/{_RUN_PARTITION_PREFIX}{run_date.isoformat()}")

    def run_dates(self) -> list[date]:
        """Return the run dates that have a snapshot directory, in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/snapshots")
        dates = (
            name.removeprefix(_RUN_PARTITION_PREFIX)
            for name in names
            if name.startswith(_RUN_PARTITION_PREFIX)
        )
        return sorted(map(date.fromisoformat, dates))

    def latest_run_before(
        self, cutoff: date, required_tables: Iterable[TableSpec]
    ) -> date | None:
        """Return the latest run date before `cutoff` with all required tables committed, if any."""
        specs = list(required_tables)
        for run_date in reversed(self.run_dates()):
            snapshot = self.snapshot(run_date)
            if run_date < cutoff and all(
                snapshot.table(spec).exists() for spec in specs
            ):
                return run_date
        return None

    def latest_snapshot(
        self, required_tables: Iterable[TableSpec], as_of: date
    ) -> Warehouse:
        """Return the latest snapshot on or before `as_of` with all required tables, or an empty one."""
        return self.snapshot(
            self.latest_run_before(as_of + timedelta(days=1), required_tables)
            or EPOCH_DATE
        )
