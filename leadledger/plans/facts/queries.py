"""Queries for each step from staged rows to the attributed fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger, Tables
from leadledger.operators import classify, fact
from leadledger.operators.attribution import ATTRIBUTED_METRICS
from leadledger.operators.date_windows import (
    build_tenant_windows,
    compute_window_totals,
)
from leadledger.operators.trends import profile_fact
from leadledger.plans import AS_OF
from leadledger.sources import extracts, traffic_reports


def classified_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each traffic row by market, channel and week."""
    ledger = Ledger.open(spark, data_dir)
    return classify.classify_traffic(ledger.tables["web_traffic"], ledger.rules)


def classified_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each campaign-day row by market, brand flag, campaign type and week."""
    ledger = Ledger.open(spark, data_dir)
    return classify.classify_ads(ledger.tables["ad_spend"], ledger.token_rules)


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered monthly summary into numeric values, keyed by month and market."""
    return Ledger.open(spark, data_dir).outcomes


def weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and ad spend grouped and sorted by tenant, ISO week, market and channel."""
    cells = Ledger.open(spark, data_dir).cells
    return fact.build_fact(cells).orderBy("tenant_id", "period", "market", "channel")


def agency_fee_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly fact table with each row's allocated agency fee and all-in cost."""
    costed = Ledger.open(spark, data_dir).costed
    return costed.select(
        *fact.GRAIN, "leads", "media_spend", "agency_fee", "all_in_cost"
    )


def patient_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each market's monthly patients to costed fact rows in proportion to online leads."""
    attributed = Ledger.open(spark, data_dir).attributed
    return attributed.select(
        *fact.GRAIN, "sessions", "clicks", *ATTRIBUTED_METRICS, "attribution_method"
    )


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, totals and chart axis values for each tenant in the attributed fact table."""
    return profile_fact(Ledger.open(spark, data_dir).attributed)


def trend_window_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum traffic and spend over each tenant's weekly, monthly and lookback windows."""
    tables = Tables(spark, data_dir)
    windows = build_tenant_windows(tables["tenants"], as_of.date())
    return compute_window_totals(windows, tables["web_traffic"], tables["ad_spend"])


def lead_event_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each property's latest traffic pull by week, counting only the configured lead event."""
    ledger = Ledger.open(spark, data_dir)
    pages = ledger.tables["traffic_pages"]
    latest_fetches = extracts.get_latest_fetches(pages, traffic_reports.SERIES)
    return fact.lead_event_traffic(
        extracts.traffic_rows(pages, latest_fetches), ledger.rules
    )
