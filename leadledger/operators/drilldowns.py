"""Drill-down panels for the reporting month: campaigns, funnels and channel mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.numbers import (
    money_sum,
    ratio,
    rounded,
    safe_ratio,
    sum_columns,
)
from leadledger.operators.classify import has_date_and_market
from leadledger.operators.joins import skew_join

_PANEL_KEY = ("tenant_id", "market", "channel")

# Maps each paid funnel step to the fact column it sums. Unpaid channels start at sessions.
FUNNEL_STEP_COLUMNS = {
    "spend": "media_spend",
    "clicks": "clicks",
    "sessions": "sessions",
    "leads": "leads",
    "patients": "attributed_patients",
}
UNPAID_STEPS = ("sessions", "leads", "patients")


def campaign_drilldown(
    campaign_weeks: DataFrame, reporting_months: DataFrame
) -> DataFrame:
    """Aggregate campaign metrics for each tenant's reporting month, excluding the agency fee."""
    months = reporting_months.select("tenant_id", col("reporting_month").alias("month"))
    classified = campaign_weeks.where(has_date_and_market("period_start"))
    return (
        skew_join(classified, months, ["tenant_id", "month"], "left_semi")
        .groupBy("tenant_id", "campaign_name", "market", "campaign_type")
        .agg(
            money_sum("spend").alias("spend"),
            *sum_columns("clicks", "impressions", "leads"),
        )
        .withColumns(
            {"cpc": ratio("spend", "clicks"), "cost_per_lead": ratio("spend", "leads")}
        )
    )


def funnel_steps(
    attributed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per market, channel and funnel step, with its ratio to the previous step."""

    def build_funnel(steps: Sequence[str]) -> Column:
        rates = [lit(None).cast("double"), *map(ratio, steps[1:], steps)]
        return array(
            *[
                struct(
                    lit(step).alias("step"),
                    col(step).alias("amount"),
                    rate.alias("rate"),
                )
                for step, rate in zip(steps, rates)
            ]
        )

    is_paid = col("channel") == settings.paid_channel
    funnel = when(is_paid, build_funnel(list(FUNNEL_STEP_COLUMNS))).otherwise(
        build_funnel(UNPAID_STEPS)
    )
    return (
        attributed.groupBy(*_PANEL_KEY)
        .agg(
            *[
                rounded(F.sum(column), 6).alias(step)
                for step, column in FUNNEL_STEP_COLUMNS.items()
            ]
        )
        .select(*_PANEL_KEY, posexplode(funnel).alias("index", "entry"))
        .select(*_PANEL_KEY, (col("index") + 1).alias("step_no"), "entry.*")
    )


def channel_mix(costed_fact: DataFrame) -> DataFrame:
    """Compute each channel's share of its market's sessions, leads and all-in cost."""
    share_cols = {
        "session_share": "sessions",
        "lead_share": "leads",
        "cost_share": "all_in_cost",
    }
    market_window = Window.partitionBy("tenant_id", "market")
    channel_totals = costed_fact.groupBy(*_PANEL_KEY).agg(
        *sum_columns(*share_cols.values())
    )
    return channel_totals.withColumns(
        {
            share: safe_ratio(metric, F.sum(metric).over(market_window))
            for share, metric in share_cols.items()
        }
    )
