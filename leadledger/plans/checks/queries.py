"""Queries for the data quality checks that gate a refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger, Tables, Warehouse
from leadledger.jobs.exports import export_failures, export_quality_report
from leadledger.operators.trends import compute_monthly_roi
from leadledger.plans import AS_OF
from leadledger.sources.sheets import check_required_columns
from leadledger.sources.traffic_reports import summarize_pull_health


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded sheet against the required columns for its source."""
    return check_required_columns(Tables(spark, data_dir)["sheet_files"])


def report_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each traffic pull's failed pages and whether the source flagged data loss."""
    return summarize_pull_health(Tables(spark, data_dir)["traffic_pages"])


def check_failure_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each failed check with the columns, days, markets or campaigns that caused it."""
    return export_failures(Tables(spark, data_dir), Warehouse(spark, output_dir))
