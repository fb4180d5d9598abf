"""Queries for the dashboard's detail panels and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger
from leadledger.operators import deltas, drilldowns, fact
from leadledger.operators.kpis import get_reporting_months
from leadledger.operators.trends import build_gap_free_series
from leadledger.plans import AS_OF


def market_week_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each market's patients and cost per patient."""
    return deltas.compute_market_deltas(Ledger.open(spark, data_dir).attributed)


def cpc_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's weekly brand and non-brand cost per click, and the change in each."""
    return deltas.cpc_heatmap(Ledger.open(spark, data_dir).campaign_weeks)


def exceptions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report threshold breaches: high-cost markets, patient count drops and CPC spikes."""
    ledger = Ledger.open(spark, data_dir)
    return deltas.find_threshold_breaches(ledger.attributed, ledger.campaign_weeks)


def campaign_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's spend, clicks, leads and unit costs for the reporting month."""
    ledger = Ledger.open(spark, data_dir)
    return drilldowns.campaign_drilldown(
        ledger.campaign_weeks, get_reporting_months(ledger.fact)
    )


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month's funnel (spend or sessions to patients) by market and channel."""
    return drilldowns.funnel_steps(Ledger.open(spark, data_dir).reporting)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of a market's sessions, leads and cost in the reporting month."""
    return drilldowns.channel_mix(Ledger.open(spark, data_dir).reporting_costed)


def weekly_trend_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a zero-filled weekly series over the trend window for each market and channel."""
    ledger = Ledger.open(spark, data_dir)
    return build_gap_free_series(ledger.fact, ledger.tenants, as_of.date())


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, leads and spend by day, market and channel."""
    ledger = Ledger.open(spark, data_dir)
    return fact.daily_performance(ledger.activity, ledger.rules)
