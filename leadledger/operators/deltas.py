"""Compute week-over-week changes and detect threshold breaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.marketing import BRAND, NON_BRAND
from leadledger.functions.numbers import ratio, relative_change, rounded
from leadledger.operators.classify import has_date_and_market
from leadledger.operators.ordering import lag_week

_MARKET_KEY = ("tenant_id", "market")


def with_weekly_changes(
    weeks: DataFrame, keys: Sequence[str], **changes: str
) -> DataFrame:
    """Add relative week-over-week change columns, given as `output_column="source_column"`."""
    lagged = weeks.withColumns(
        {name: lag_week(source, keys) for name, source in changes.items()}
    )
    return lagged.withColumns(
        {name: relative_change(source, col(name)) for name, source in changes.items()}
    )


def compute_market_deltas(attributed: DataFrame) -> DataFrame:
    """Compute weekly patients and cost per patient by market, with week-over-week changes."""
    weekly = (
        attributed.groupBy(*_MARKET_KEY, "period", "period_start")
        .agg(
            rounded(F.sum("attributed_patients"), 6).alias("patients"),
            rounded(F.sum("all_in_cost"), 6).alias("cost"),
        )
        .withColumn("cost_per_patient", rounded(ratio("cost", "patients"), 2))
    )
    return with_weekly_changes(
        weekly,
        _MARKET_KEY,
        patients_change="patients",
        cost_per_patient_change="cost_per_patient",
    ).drop("period_start")


def cpc_heatmap(campaign_weeks: DataFrame) -> DataFrame:
    """Compute weekly brand and non-brand cost per click by market, with week-over-week changes."""
    campaign_types = (BRAND, NON_BRAND)

    def sum_for_type(metric: str, campaign_type: str) -> Column:
        return F.sum(when(col("campaign_type") == campaign_type, col(metric)))

    def cpc_columns(campaign_type: str) -> list[Column]:
        change = col(f"{campaign_type}_change")
        direction = (
            when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
        )
        return [
            col(f"{campaign_type}_cpc"),
            change,
            direction.alias(f"{campaign_type}_move"),
        ]

    weekly = (
        campaign_weeks.where(has_date_and_market("period_start"))
        .groupBy(*_MARKET_KEY, "period", "period_start")
        .agg(
            *[
                ratio(sum_for_type("spend", t), sum_for_type("clicks", t)).alias(
                    f"{t}_cpc"
                )
                for t in campaign_types
            ]
        )
    )
    deltas = with_weekly_changes(
        weekly, _MARKET_KEY, **{f"{t}_change": f"{t}_cpc" for t in campaign_types}
    )
    return deltas.select(
        *_MARKET_KEY, "period", *cpc_columns(BRAND), *cpc_columns(NON_BRAND)
    )


def find_threshold_breaches(
    attributed: DataFrame,
    campaign_weeks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per weekly breach: high cost per patient, patient drop or large CPC change."""

    def check_rule(rule: str, metric_col: str, is_breach: Column) -> Column:
        observed = when(is_breach, col(metric_col)).alias("observed")
        return struct(lit(rule).alias("rule"), observed)

    exceeds_max_cost = col("cost_per_patient") > settings.max_cost_per_patient
    exceeds_max_drop = col("patients_change") < -settings.max_patient_drop
    market_rules = array(
        check_rule("cost_per_patient_high", "cost_per_patient", exceeds_max_cost),
        check_rule("patient_drop", "patients_change", exceeds_max_drop),
    )
    campaign_rules = array(
        check_rule(
            "cpc_move", "cpc_change", F.abs("cpc_change") > settings.max_cpc_move
        )
    )

    market_deltas = compute_market_deltas(attributed).withColumn(
        "campaign_name", lit("")
    )
    campaign_cpc = campaign_weeks.where(has_date_and_market("period_start"))
    campaign_cpc = campaign_cpc.withColumn("cpc", ratio("spend", "clicks"))
    campaign_deltas = with_weekly_changes(
        campaign_cpc, ["tenant_id", "campaign_name"], cpc_change="cpc"
    )
    key_cols = ["tenant_id", "period", "market", "campaign_name"]
    return (
        market_deltas.select(*key_cols, inline(market_rules))
        .unionByName(campaign_deltas.select(*key_cols, inline(campaign_rules)))
        .where(col("observed").isNotNull())
        .select("tenant_id", "period", "rule", "market", "campaign_name", "observed")
    )
