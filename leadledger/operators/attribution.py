"""Attribute new patients to weeks and channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.marketing import online_leads
from leadledger.functions.numbers import or_zero, ratio
from leadledger.operators.outcomes import MARKET_MONTH_KEY, reported_patients

# Possible values of the `attribution_method` column.
METHOD_DIRECT = "direct_from_key_events"
METHOD_PROPORTIONAL = "proportional_from_online_leads"
METHOD_UNAVAILABLE = "unavailable"

ATTRIBUTED_METRICS = (
    "leads",
    "media_spend",
    "agency_fee",
    "all_in_cost",
    "online_lead_share",
    "attributed_patients",
)


def attribute_patients(
    fact_with_costs: DataFrame,
    outcomes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Allocate each market's monthly patients to its fact rows in proportion to online leads.

    Adds `online_lead_share` (within the period), `attributed_patients` and `attribution_method`.
    Patients in a market-month without positive online leads are left unattributed.
    """
    leads = online_leads(settings)
    month_leads = F.sum(leads).over(Window.partitionBy(*MARKET_MONTH_KEY))
    period_leads = F.sum(leads).over(
        Window.partitionBy(*MARKET_MONTH_KEY, "period_start")
    )
    patients = try_element_at(try_element_at("reported", "month"), "market")
    method = when(col("has_summary"), METHOD_PROPORTIONAL).otherwise(METHOD_UNAVAILABLE)
    return (
        fact_with_costs.join(_collect_reported_by_tenant(outcomes), "tenant_id", "left")
        .withColumns({"new_patients": patients, "has_summary": isnotnull("reported")})
        .drop("reported")
        # A single sort satisfies the required ordering of both windows.
        .sortWithinPartitions(*MARKET_MONTH_KEY, "period_start")
        .select(
            *fact_with_costs.columns,
            or_zero(ratio(leads, period_leads)).alias("online_lead_share"),
            or_zero(col("new_patients") * ratio(leads, month_leads)).alias(
                "attributed_patients"
            ),
            method.alias("attribution_method"),
        )
    )


def attribute_directly(matches: DataFrame, attributed: DataFrame) -> DataFrame:
    """Count patients per market, month and channel, using matched leads where available.

    Market-months with no matches fall back to proportional attribution. Methods are never mixed
    within a market-month.
    """
    direct = matches.where(col("lead_id").isNotNull()).select(
        *MARKET_MONTH_KEY,
        "channel",
        lit(METHOD_DIRECT).alias("attribution_method"),
        lit(1.0).alias("attributed_patients"),
    )
    is_direct = col("attribution_method") == METHOD_DIRECT
    return (
        direct.unionByName(attributed.select(*direct.columns))
        .groupBy(*MARKET_MONTH_KEY, "channel", "attribution_method")
        .agg(F.sum("attributed_patients").alias("patients"))
        .withColumn(
            "any_direct", bool_or(is_direct).over(Window.partitionBy(*MARKET_MONTH_KEY))
        )
        .where(is_direct == col("any_direct"))
        .drop("any_direct")
    )


def _collect_reported_by_tenant(outcomes: DataFrame) -> DataFrame:
    """Collect each tenant's `reported` patients into a nested map keyed by month, then market.

    With `tenant_id` as the only join key, a fact table partitioned by tenant needs no shuffle.
    """

    def collect_map(key: str, value: str) -> Column:
        entry = when(isnotnull(key), struct(key, value))
        return map_from_entries(collect_list(entry)).alias("reported")

    reported = reported_patients(outcomes).repartition("tenant_id")
    by_month = reported.groupBy("tenant_id", "month").agg(
        collect_map("market", "new_patients")
    )
    return by_month.groupBy("tenant_id").agg(collect_map("month", "reported"))
