"""Allocate the agency fee across fact rows to compute all-in cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from leadledger.config import DEFAULT_SETTINGS, Cadence, Settings
from leadledger.functions.numbers import ratio


def period_fee(
    settings: Settings = DEFAULT_SETTINGS, cadence: Cadence = Cadence.WEEKLY
) -> Column:
    """Return one period's share of `monthly_fee`.

    Partial weeks are charged in full, and negative fees are clamped to 0.
    """
    fee = greatest(col("monthly_fee").cast("double"), lit(0.0))
    return fee / settings.weeks_per_month if cadence is Cadence.WEEKLY else fee


def allocate_fees(
    fact: DataFrame,
    tenants: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    cadence: Cadence = Cadence.WEEKLY,
) -> DataFrame:
    """Add `media_spend`, `agency_fee` and `all_in_cost` to the fact rows of known tenants.

    Within a period, each fee pool is allocated across its channel's markets in proportion to the
    pool's weight column. Negative weights are clamped to 0, and the pool is split evenly if the
    total weight is 0. A pool whose channel has no rows is left unallocated.
    """
    pool_share = weight = lit(0.0)
    for pool in settings.fee_pools:
        in_pool = col("channel") == pool.channel
        pool_share = when(in_pool, max(pool.share, 0.0)).otherwise(pool_share)
        weight = when(in_pool, greatest(pool.weight, lit(0.0))).otherwise(weight)

    window = Window.partitionBy("tenant_id", "period_start", "channel")
    row_share = coalesce(
        ratio(weight, F.sum(weight).over(window)), 1 / count("*").over(window)
    )
    return (
        fact.join(tenants.select("tenant_id", "monthly_fee"), "tenant_id")
        .withColumn("media_spend", col("spend").cast("double"))
        .withColumn(
            "agency_fee", period_fee(settings, cadence) * pool_share * row_share
        )
        .withColumn("all_in_cost", col("media_spend") + col("agency_fee"))
        .drop("monthly_fee")
    )
