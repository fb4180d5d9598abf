"""Actionable weekly metrics: threshold breaches, week-over-week deltas, CPC and campaign results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import week_label
from leadledger.operators import deltas
from leadledger.operators.drilldowns import campaign_drilldown

DELTAS = "deltas"
HEATMAP = "by_market_campaign_type"
CAMPAIGNS = "by_campaign"
EXCEPTIONS = "exceptions"

# Patients cannot be attributed to campaigns until they are matched to leads.
PENDING_ITEMS = ("patients", "cost_per_patient")

SCHEMA = """
    tenant_id bigint, section string, period string, market string, campaign_name string,
    item string, value double, is_current boolean
"""
_INSIGHT_KEY = ("tenant_id", "period", "market", "campaign_name")


def build_weekly_insights(
    attributed: DataFrame,
    campaign_weeks: DataFrame,
    reporting_months: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per metric across all weeks, including metrics with null values.

    `is_current` flags the last completed week and the campaign rows, which cover the reporting month.
    """
    campaigns = (
        campaign_drilldown(campaign_weeks, reporting_months)
        .join(
            reporting_months.selectExpr("tenant_id", "reporting_month AS period"),
            "tenant_id",
        )
        .withColumns(dict.fromkeys(PENDING_ITEMS, lit(None)))
    )
    sections = {
        DELTAS: _figures(
            deltas.compute_market_deltas(attributed),
            [
                "patients",
                "cost_per_patient",
                "patients_change",
                "cost_per_patient_change",
            ],
        ),
        HEATMAP: _figures(
            deltas.cpc_heatmap(campaign_weeks),
            ["brand_cpc", "brand_change", "non_brand_cpc", "non_brand_change"],
        ),
        CAMPAIGNS: _figures(
            campaigns, ["spend", "clicks", "cpc", "leads", *PENDING_ITEMS]
        ),
        EXCEPTIONS: deltas.find_threshold_breaches(
            attributed, campaign_weeks, settings
        ).selectExpr(*_INSIGHT_KEY, "rule AS item", "observed AS value"),
    }
    section_dfs = [df.withColumn("section", lit(name)) for name, df in sections.items()]
    last_week = week_label(lit(as_of - timedelta(weeks=1)))
    is_current = (col("section") == CAMPAIGNS) | (col("period") == last_week)
    return reduce(DataFrame.unionByName, section_dfs).select(
        "tenant_id",
        "section",
        *_INSIGHT_KEY[1:],
        "item",
        "value",
        is_current.alias("is_current"),
    )


def _figures(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    if "campaign_name" not in df.columns:
        df = df.withColumn("campaign_name", lit(""))
    values = [col(metric).cast("double").alias(metric) for metric in metrics]
    return df.select(*_INSIGHT_KEY, *values).unpivot(
        list(_INSIGHT_KEY), list(metrics), "item", "value"
    )
