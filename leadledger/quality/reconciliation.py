"""Reconcile source costs and patient counts against the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from leadledger.config import DEFAULT_SETTINGS, UNCLASSIFIED, Settings
from leadledger.functions.marketing import online_leads
from leadledger.functions.numbers import money_sum, or_zero
from leadledger.operators.fees import period_fee
from leadledger.operators.outcomes import MARKET_MONTH_KEY


def reconcile_costs(
    campaign_weeks: DataFrame,
    cost_fact: DataFrame,
    tenants: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile each tenant's staged ad cost and weekly agency fees against the fact table.

    Staged totals come from the ads and fact totals from the fact table, so they cross-check.
    """

    def sum_spend_where(condition: Column) -> Column:
        return money_sum(when(condition, col("spend")))

    is_undated = isnull("period_start")
    staged_totals = campaign_weeks.groupBy("tenant_id").agg(
        money_sum("spend").alias("staged_cost"),
        sum_spend_where(is_undated).alias("undated_cost"),
        sum_spend_where(~is_undated & (col("market") == UNCLASSIFIED)).alias(
            "unclassified_cost"
        ),
    )

    unallocated_share = lit(0.0)
    for pool in settings.fee_pools:
        has_rows = bool_or(col("channel") == pool.channel)
        unallocated_share += when(has_rows, 0.0).otherwise(max(pool.share, 0.0))
    weekly_totals = cost_fact.groupBy("tenant_id", "period_start").agg(
        money_sum("spend").alias("spend"),
        F.sum("agency_fee").alias("agency_fee"),
        unallocated_share.alias("idle_share"),
    )
    fact_totals = weekly_totals.groupBy("tenant_id").agg(
        money_sum("spend").alias("fact_spend"),
        count("*").alias("weeks"),
        F.sum("agency_fee").alias("fee_allocated"),
        F.sum("idle_share").alias("idle_weeks"),
    )

    measures = (
        "staged_cost",
        "undated_cost",
        "unclassified_cost",
        "fact_spend",
        "weeks",
    )
    return (
        tenants.join(staged_totals, "tenant_id", "left")
        .join(fact_totals, "tenant_id", "left")
        .select(
            "tenant_id",
            *[or_zero(name).alias(name) for name in measures],
            (or_zero("weeks") * period_fee(settings)).alias("fee_due"),
            or_zero("fee_allocated").alias("fee_allocated"),
            (or_zero("idle_weeks") * period_fee(settings)).alias("fee_unallocated"),
        )
    )


def reconcile_outcomes(
    outcomes: DataFrame,
    attributed: DataFrame,
    markets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare summary and fact totals per market and month, and classify any discrepancy."""
    sheet_totals = outcomes.groupBy(*MARKET_MONTH_KEY).agg(
        count("*").alias("sheet_rows"),
        F.sum("new_patients_online").alias("sheet_patients"),
        F.sum("total_leads").alias("sheet_leads"),
    )
    fact_totals = attributed.groupBy(*MARKET_MONTH_KEY).agg(
        F.sum("attributed_patients").alias("fact_patients"),
        F.sum("leads").alias("fact_leads"),
        F.sum(online_leads(settings)).alias("online_leads"),
    )
    known_markets = markets.select(
        "tenant_id", "market", lit(True).alias("known")
    ).distinct()
    finding = (
        when(isnull("sheet_rows"), "fact_only")
        .when(isnull("fact_leads") & isnull("known"), "unknown_market")
        .when(isnull("fact_leads"), "sheet_only")
        .when(col("online_leads") <= 0, "no_online_leads")
        .when(col("sheet_rows") > 1, "repeated")
        .otherwise("ok")
    )
    measures = (
        "sheet_rows",
        "sheet_patients",
        "sheet_leads",
        "fact_patients",
        "fact_leads",
    )
    return (
        sheet_totals.join(fact_totals, list(MARKET_MONTH_KEY), "full")
        .join(known_markets, ["tenant_id", "market"], "left")
        .select(
            *MARKET_MONTH_KEY,
            *[or_zero(name).alias(name) for name in measures],
            finding.alias("finding"),
        )
    )
