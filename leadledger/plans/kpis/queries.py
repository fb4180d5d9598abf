"""Queries for headline KPIs and their trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger
from leadledger.operators import kpis, trends
from leadledger.operators.outcomes import reported_patients


def reporting_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's KPI reporting month: the latest with at least four weeks of data."""
    return kpis.get_reporting_months(Ledger.open(spark, data_dir).fact)


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's ROI, patients, costs and profit for its reporting month."""
    return Ledger.open(spark, data_dir).overview


def kpi_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting-month ROI and cost per patient overall, by market, by channel and both."""
    return Ledger.open(spark, data_dir).kpis


def cpl_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost per lead with the industry benchmark at every KPI level."""
    return kpis.compare_with_benchmark(Ledger.open(spark, data_dir).kpis)


def monthly_roi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new patients and ROI for each tenant and month in the fact table."""
    ledger = Ledger.open(spark, data_dir)
    return trends.compute_monthly_roi(ledger.costed, ledger.outcomes, ledger.tenants)


def market_patient_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's new patients by market and month; corrections replace earlier rows."""
    return reported_patients(Ledger.open(spark, data_dir).outcomes)


def channel_patient_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed new patients by channel and month."""
    return trends.sum_patients_by_channel(Ledger.open(spark, data_dir).attributed)


def weekly_spend_leads_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's weekly media spend and leads."""
    return trends.sum_spend_and_leads(Ledger.open(spark, data_dir).fact)
