"""Queries that store history, restate it, or compare it with current data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadledger import Ledger, Tables, Warehouse
from leadledger.functions.dates import as_utc
from leadledger.jobs import history, snapshots
from leadledger.operators import changes
from leadledger.operators.attribution import ATTRIBUTED_METRICS
from leadledger.operators.fact import GRAIN
from leadledger.plans import AS_OF
from leadledger.sources import sheets
from leadledger.sources.schemas import SUMMARY_COLUMNS
from leadledger.storage import layout


def snapshot_history_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Snapshot the last three weekly runs, rerun the latest, and return the stored row counts."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    snapshots.take_snapshots(tables, warehouse, _weekly_run_dates(as_of, 3))
    snapshots.take_snapshots(tables, warehouse, [as_of.date()])
    return snapshots.snapshot_inventory(warehouse)


def previous_snapshot_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Snapshot the inputs of three weekly runs and replay last week's headline KPIs from them."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    snapshots.take_snapshots(
        tables, warehouse, _weekly_run_dates(as_of, 3), snapshots.RAW_DATASETS
    )
    return snapshots.replay_previous_snapshot(tables, warehouse, as_of.date())


def snapshot_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Snapshot the fact table for this week and last week, and return new or changed rows."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    snapshots.take_snapshots(
        tables, warehouse, _weekly_run_dates(as_of, 2), [layout.FACT_SNAPSHOT]
    )
    return snapshots.drift_since_previous(warehouse, as_of.date())


def traffic_lookback_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the trailing 100 days of traffic with the latest extract; return all history."""
    return history.restate_traffic(
        Tables(spark, data_dir), Warehouse(spark, output_dir)
    )


def ads_restatement_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest ads extract into ad history and return the changed campaign-days."""
    return history.restate_ads(Tables(spark, data_dir), Warehouse(spark, output_dir))


def market_rules_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the fact table with all pending markets live; return reassigned traffic and spend."""
    tables = Tables(spark, data_dir)
    live_markets = tables["markets"].withColumn("status", lit("live"))
    return history.restate_markets(tables, live_markets, Warehouse(spark, output_dir))


def summary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the additions, removals and corrections in each valid upload of a tenant's summary."""
    summary_files = Tables(spark, data_dir)["sheet_files"].where(
        col("tab") == sheets.SUMMARY_TAB
    )
    parsed_files = sheets.parse_sheet_files(summary_files)
    valid_uploads = parsed_files.where(sheets.has_columns(SUMMARY_COLUMNS))
    return changes.summary_revisions(
        valid_uploads, sheets.parse_summary_rows(parsed_files)
    )


def incremental_attribution_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store last week's attributed fact table, apply newly loaded rows, and return the full table.

    `refreshed` flags the tenant-months affected by the new rows; the rest are not rewritten.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table(layout.ATTRIBUTION_BASIS).exists():
        last_run = as_of - timedelta(weeks=1)
        history.update_attribution(tables.loaded_before(last_run), warehouse, last_run)
    updated = history.update_attribution(tables, warehouse, as_of)
    is_refreshed = col("written_by") == as_utc(as_of).isoformat()
    return updated.select(*GRAIN, *ATTRIBUTED_METRICS, is_refreshed.alias("refreshed"))


def kpi_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill KPIs for every past month at all four levels and return the history table."""
    return history.backfill_kpis(
        Ledger.open(spark, data_dir), Warehouse(spark, output_dir)
    )


def _weekly_run_dates(as_of: datetime, num_runs: int) -> list[date]:
    return [as_of.date() - timedelta(weeks=weeks_ago) for weeks_ago in range(num_runs)]
