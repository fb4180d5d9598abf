"""Dated snapshots of a run's inputs and fact table, for auditing, replay and drift detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import as_utc
from leadledger.ledger import Ledger
from leadledger.operators import fact
from leadledger.operators.changes import detect_fact_drift
from leadledger.operators.joins import repartition_by_tenant
from leadledger.session import run_concurrently
from leadledger.sources.tables import Tables
from leadledger.storage import layout
from leadledger.storage.scratch import materialize
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import EPOCH_DATE, Warehouse

# Start time of a scheduled run, in UTC.
RUN_TIME = time(12)

RAW_DATASETS = tuple(layout.RAW_TABLES.values())
RAW_AND_ATTRIBUTED_DATASETS = (*RAW_DATASETS, layout.ATTRIBUTED_SNAPSHOT)
_DERIVED_DATASETS = (layout.FACT_SNAPSHOT, layout.ATTRIBUTED_SNAPSHOT)


def take_snapshots(
    tables: Tables,
    warehouse: Warehouse,
    run_dates: Iterable[date],
    datasets: Iterable[TableSpec] = RAW_AND_ATTRIBUTED_DATASETS,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Write a point-in-time snapshot of each dataset per run date, overwriting any existing one.

    Each row is classified only once, regardless of how many snapshots include it.
    """
    spark = warehouse.spark
    ledger = Ledger(tables, settings)
    sorted_dates = sorted(set(run_dates))
    writes = list(product(sorted_dates, datasets))
    derived_writes = [
        (run_date, spec) for run_date, spec in writes if spec in _DERIVED_DATASETS
    ]

    def write_raw(run_date: date, spec: TableSpec) -> None:
        tables_as_of = tables.loaded_before(_run_cutoff(run_date))
        warehouse.snapshot(run_date).table(spec).replace(
            tables_as_of[spec.name.removeprefix("raw/")]
        )

    def write_derived(cells: DataFrame, run_date: date, spec: TableSpec) -> None:
        cells_as_of = repartition_by_tenant(cells.where(col("first_run") <= run_date))
        rows = fact.build_fact(fact.sum_by_cell(cells_as_of))
        if spec == layout.ATTRIBUTED_SNAPSHOT:
            rows = ledger.with_patients(ledger.with_fees(rows))
        warehouse.snapshot(run_date).table(spec).replace(rows)

    def write_all_derived() -> None:
        if derived_writes:
            cells = materialize(_aggregate_cells_by_first_run(ledger, sorted_dates))
            run_concurrently(
                spark,
                *[partial(write_derived, cells, *write) for write in derived_writes],
            )

    raw_tasks = [
        partial(write_raw, *write) for write in writes if write not in derived_writes
    ]
    run_concurrently(spark, write_all_derived, *raw_tasks)


def snapshot_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row counts per tenant for each stored raw and attributed snapshot."""

    def read_with_metadata(run_date: date, spec: TableSpec) -> DataFrame:
        stage, dataset = spec.name.split("/")
        return (
            warehouse.snapshot(run_date)
            .table(spec)
            .read()
            .select(
                lit(run_date).alias("run_date"),
                lit(stage).alias("stage"),
                lit(dataset).alias("dataset"),
                "tenant_id",
            )
        )

    snapshots = product(
        warehouse.run_dates() or [EPOCH_DATE], RAW_AND_ATTRIBUTED_DATASETS
    )
    rows = reduce(
        DataFrame.unionByName,
        [read_with_metadata(run_date, spec) for run_date, spec in snapshots],
    )
    return rows.groupBy(*rows.columns).agg(count("*").alias("row_count"))


def replay_previous_snapshot(
    tables: Tables,
    warehouse: Warehouse,
    before_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the overview KPIs from the latest raw snapshot before a date, using current rules.

    The result is empty if there is no such snapshot.
    """
    run_date = warehouse.latest_run_before(before_date, RAW_DATASETS) or EPOCH_DATE
    snapshot = warehouse.snapshot(run_date)
    raw_tables = {
        name: snapshot.table(spec).read() for name, spec in layout.RAW_TABLES.items()
    }
    overview = Ledger(tables.replacing(**raw_tables), settings).overview
    return overview.select(
        "tenant_id", lit(run_date).alias("run_date"), *overview.columns[1:]
    )


def drift_since_previous(
    warehouse: Warehouse, run_date: date, dataset: TableSpec = layout.FACT_SNAPSHOT
) -> DataFrame:
    """Return the cells that differ between a run date's fact snapshot and the previous one.

    To compare two refreshes, pass the attributed snapshot as `dataset`, since that is what they store.
    """
    previous_date = warehouse.latest_run_before(run_date, [dataset]) or EPOCH_DATE
    old_fact, new_fact = (
        warehouse.snapshot(day).table(dataset).read()
        for day in (previous_date, run_date)
    )
    return detect_fact_drift(old_fact, new_fact, previous_date)


def _run_cutoff(run_date: date) -> datetime:
    return as_utc(datetime.combine(run_date, RUN_TIME))


def _aggregate_cells_by_first_run(
    ledger: Ledger, run_dates: Sequence[date]
) -> DataFrame:
    """Aggregate by cell and `first_run`, the earliest of the sorted run dates to include a row."""
    tables = ledger.tables.loaded_before(_run_cutoff(run_dates[-1]))
    settings = ledger.settings
    rows = fact.activity(
        tables["web_traffic"], tables["ad_spend"], settings, keeping=["loaded_at"]
    )
    eligible_runs = [
        when(col("loaded_at") < _run_cutoff(day), lit(day)) for day in run_dates
    ]
    rows = fact.with_period(rows).withColumn("first_run", coalesce(*eligible_runs))
    return fact.sum_by_market(rows, ledger.rules, settings, "period_start", "first_run")
