"""Queries based on sketches or fitted models."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger, Tables
from leadledger.models import forecast, markov, regression, scoring
from leadledger.operators import benchmarks
from leadledger.operators.contacts import estimate_unique_contacts
from leadledger.operators.leads import match_patients
from leadledger.operators.outcomes import reported_patients
from leadledger.plans import AS_OF


def approx_unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contacts by month, by channel and overall."""
    return estimate_unique_contacts(Tables(spark, data_dir)["lead_captures"])


def approx_cpc_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily cost-per-click percentiles across all tenants, by month and campaign type."""
    return benchmarks.compute_cpc_percentiles(Tables(spark, data_dir)["ad_spend"])


def approx_frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that account for at least 0.5% of a channel's sessions across all tenants."""
    return benchmarks.find_frequent_sources(Tables(spark, data_dir)["web_traffic"])


def markov_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute patients to channels by each channel's Markov removal effect on conversion."""
    tables = Tables(spark, data_dir)
    leads = tables["lead_captures"]
    return markov.compute_channel_credit(
        leads, match_patients(tables["patient_intakes"], leads)
    )


def lead_conversion_scores(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict each newer lead's 30-day conversion probability, training on earlier leads."""
    tables = Tables(spark, data_dir)
    labelled_leads = scoring.label_conversions(
        tables["lead_captures"], tables["patient_intakes"]
    )
    return scoring.score_leads(labelled_leads, train_before)


def channel_yield_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-tenant regression of patients per lead for each online channel."""
    ledger = Ledger.open(spark, data_dir)
    return regression.fit_channel_yields(
        ledger.fact, reported_patients(ledger.outcomes)
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of paid leads against weekly spend for each market."""
    return regression.fit_spend_response(Ledger.open(spark, data_dir).fact)


def weekly_lead_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest each market's lead forecast, holding out the last four completed weeks."""
    forecast_start = as_of.date() - timedelta(days=as_of.weekday(), weeks=4)
    return forecast.forecast_leads(Ledger.open(spark, data_dir).fact, forecast_start)


def patient_nowcast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate new patients per market for the last completed month without using its summary."""
    ledger = Ledger.open(spark, data_dir)
    previous_month = f"{as_of.replace(day=1) - timedelta(days=1):%Y-%m}"
    return forecast.nowcast_patients(
        ledger.fact, reported_patients(ledger.outcomes), previous_month
    )
