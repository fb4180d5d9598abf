"""Forecast weekly leads and nowcast the current month's patients."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.marketing import online_leads
from leadledger.functions.numbers import or_zero, ratio
from leadledger.operators.outcomes import MARKET_MONTH_KEY
from leadledger.storage.scratch import materialize


def forecast_leads(
    fact: DataFrame, first_monday: date, weeks: int = 4, decay: float = 0.8
) -> DataFrame:
    """Return forecast and actual leads per market for `weeks` weeks starting at `first_monday`.

    The forecast is the exponentially weighted mean of all prior weeks since the market's first,
    with missing weeks counted as 0. Weekly counts are mostly noise around a slowly moving level, so
    this outperforms a naive last-week forecast and needs one aggregation for any history length.
    """
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday")
    age_weeks = datediff(lit(first_monday), "period_start") / 7
    lag_weeks = when(age_weeks > 0, age_weeks)

    def build_week_actuals(monday: date) -> Column:
        actual = or_zero(F.sum(when(col("period_start") == monday, col("leads"))))
        return struct(lit(monday).alias("period_start"), actual.alias("actual_leads"))

    series = fact.groupBy("tenant_id", "market").agg(
        F.sum(col("leads") * F.pow(decay, lag_weeks - 1)).alias("weighted_leads"),
        F.max(lag_weeks).alias("history_weeks"),
        array(
            *[
                build_week_actuals(first_monday + timedelta(weeks=n))
                for n in range(weeks)
            ]
        ).alias("ahead"),
    )
    total_weight = (1 - F.pow(decay, "history_weeks")) / (1 - decay)
    level = greatest(col("weighted_leads") / total_weight, lit(0.0))
    return series.where(isnotnull("history_weeks")).select(
        "tenant_id", "market", inline("ahead"), level.alias("forecast_leads")
    )


def nowcast_patients(
    fact: DataFrame,
    reported: DataFrame,
    month: str,
    settings: Settings = DEFAULT_SETTINGS,
    prior_leads: float = 50.0,
) -> DataFrame:
    """Return estimated patients per market for `month`, with reported patients where available.

    The estimate is the month's online leads times the market's historical patients-per-lead rate.
    That rate is shrunk toward the tenant rate, and the tenant rate toward the global rate, with a
    prior weight of `prior_leads` leads, so markets and tenants without a summary still get an
    estimate. Months reported as 0 are excluded from training because unparseable cells also read 0.
    """
    market_months = (
        fact.where(col("month") <= month)
        .groupBy(*MARKET_MONTH_KEY)
        .agg(greatest(F.sum(online_leads(settings)), lit(0.0)).alias("leads"))
        .join(reported, list(MARKET_MONTH_KEY), "left")
    )
    is_target = col("month") == month
    is_training = ~is_target & (col("leads") > 0) & (col("new_patients") > 0)
    markets = materialize(
        market_months.groupBy("tenant_id", "market").agg(
            or_zero(F.sum(when(is_training, col("new_patients")))).alias(
                "past_patients"
            ),
            or_zero(F.sum(when(is_training, col("leads")))).alias("past_leads"),
            F.max(when(is_target, col("leads"))).alias("leads"),
            F.max(when(is_target, col("new_patients"))).alias("reported_patients"),
        )
    )

    def shrink_rate(prior: Column, patients: Column, leads: Column) -> Column:
        return (patients + prior * prior_leads) / (leads + prior_leads)

    patients = col("past_patients")
    leads = col("past_leads")
    tenant_window = Window.partitionBy("tenant_id")
    global_rate = markets.agg(or_zero(ratio(F.sum(patients), F.sum(leads)))).scalar()
    tenant_totals = F.sum(patients).over(tenant_window), F.sum(leads).over(
        tenant_window
    )
    tenant_rate = shrink_rate(global_rate, *tenant_totals)
    estimate = col("leads") * shrink_rate(tenant_rate, patients, leads)
    return markets.select(
        "tenant_id", "market", "reported_patients", estimate.alias("estimated_patients")
    ).where(isnotnull("estimated_patients"))
