"""Queries that run a stream over all available input and return the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger, Warehouse
from leadledger.operators.attribution import ATTRIBUTED_METRICS
from leadledger.operators.fact import GRAIN
from leadledger.streaming import health, landing, pairs, recent, rollups


def stream_traffic_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly sessions and leads by market and channel from new traffic files."""
    warehouse = Warehouse(spark, output_dir)
    rollups.follow_traffic(Ledger.open(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(rollups.TRAFFIC_ROLLUP).read()


def stream_spend_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update month-to-date ad spend by market and campaign type from new ad files."""
    warehouse = Warehouse(spark, output_dir)
    rollups.follow_spend(Ledger.open(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(rollups.SPEND_ROLLUP).read()


def incremental_period_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update per-label aggregates from new traffic and ad files; build the weekly fact table."""
    ledger = Ledger.open(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    recent.follow_weeks(ledger, warehouse).awaitTermination()
    return recent.build_current_fact(ledger, warehouse)


def stream_attribution_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the costed, attributed fact table from new traffic and ad files."""
    warehouse = Warehouse(spark, output_dir)
    rollups.follow_attribution(
        Ledger.open(spark, data_dir), warehouse
    ).awaitTermination()
    return (
        warehouse.table(rollups.LIVE_ATTRIBUTION)
        .read()
        .select(*GRAIN, *ATTRIBUTED_METRICS)
    )


def stream_report_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the status of each property's latest traffic pull from new report pages."""
    warehouse = Warehouse(spark, output_dir)
    landing.follow_reports(Ledger.open(spark, data_dir), warehouse).awaitTermination()
    return landing.landing_status(warehouse)


def stream_producer_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each producer's latest status and failures since its last success from the log."""
    warehouse = Warehouse(spark, output_dir)
    health.follow_producers(Ledger.open(spark, data_dir), warehouse).awaitTermination()
    return health.producer_health(warehouse)


def stream_lead_intake_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each patient to all leads with the same click ID in the 100 days before intake."""
    warehouse = Warehouse(spark, output_dir)
    pairs.follow_pairs(Ledger.open(spark, data_dir), warehouse).awaitTermination()
    return warehouse.table(pairs.LEAD_INTAKE_PAIRS).read()
