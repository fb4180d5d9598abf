"""ROI and acquisition cost KPIs: overall, by market, by channel and by both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from leadledger.config import ALL, DEFAULT_SETTINGS, Settings
from leadledger.functions.numbers import rounded, safe_ratio, sum_columns

# The grouping dimensions of each aggregation level.
LEVELS = {
    "overview": (),
    "market": ("market",),
    "channel": ("channel",),
    "market_channel": ("market", "channel"),
}
SUMMARY_LEVELS = ("overview", "market")
LEVEL_KEY = ("level", "market", "channel")
KPI_METRICS = (
    "online_new_patients",
    "total_leads",
    "all_in_cost",
    "media_spend",
    "roi",
    "cost_per_online_new_patient",
    "marketing_profitability",
    "blended_cpl",
)
KPI_METRICS_SCHEMA = """
    online_new_patients double, total_leads bigint, all_in_cost double, media_spend double,
    roi double, cost_per_online_new_patient double, marketing_profitability double,
    blended_cpl double
"""


def mark_complete_months(
    fact: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `periods`, the distinct period count per tenant and month, and a `complete` flag."""
    month_window = Window.partitionBy("tenant_id", "month")
    with_counts = fact.withColumn(
        "periods", size(collect_set("period_start").over(month_window))
    )
    return with_counts.withColumn(
        "complete", col("periods") >= settings.complete_month_periods
    )


def filter_to_reporting_month(
    fact: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to each tenant's latest complete month, falling back to its latest month."""
    reporting_month = F.max(struct("complete", "month")).over(
        Window.partitionBy("tenant_id")
    )
    return (
        mark_complete_months(fact, settings)
        .withColumn("best", reporting_month)
        .where(col("month") == col("best.month"))
        .drop("best")
    )


def get_reporting_months(
    fact: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per tenant describing its KPI reporting month."""
    period_counts = fact.groupBy("tenant_id", "month", "period_start").count()
    return (
        filter_to_reporting_month(period_counts, settings)
        .groupBy("tenant_id", col("month").alias("reporting_month"))
        .agg(
            count("*").alias("periods"),
            bool_or("complete").alias("complete"),
            F.sum("count").alias("fact_rows"),
        )
    )


def profit(patients: Column) -> Column:
    """Return the assumed patient revenue minus the row's all-in cost."""
    return patients * col("revenue_per_patient").cast("double") - col("all_in_cost")


def compute_monthly_kpis(
    attributed: DataFrame,
    outcomes: DataFrame,
    tenants: DataFrame,
    levels: Sequence[str] = tuple(LEVELS),
) -> DataFrame:
    """Compute KPIs per tenant and month from an attributed fact table with a `complete` flag.

    The monthly summary has no channel dimension. The overview and market levels take patients and
    leads from it wherever it has a matching row, while the channel levels take them from the fact
    table. Costs reconcile across levels; patients and leads may not.
    """
    key = ["tenant_id", "month", *LEVEL_KEY]
    fact_totals = (
        _explode_levels(attributed, levels)
        .groupBy(*key)
        .agg(
            bool_or("complete").alias("complete"),
            *sum_columns("all_in_cost", "media_spend", "attributed_patients", "leads"),
        )
    )
    summary_totals = (
        _explode_levels(outcomes, SUMMARY_LEVELS)
        .groupBy(*key)
        .agg(*sum_columns("new_patients_online", "total_leads"))
    )
    patients = coalesce("new_patients_online", "attributed_patients")
    leads = coalesce("total_leads", "leads")
    return (
        fact_totals.join(summary_totals, key, "left")
        .join(tenants.select("tenant_id", "revenue_per_patient"), "tenant_id")
        .select(
            *key,
            "complete",
            rounded(patients, 1).alias("online_new_patients"),
            rounded(leads, 0).try_cast("bigint").alias("total_leads"),
            rounded("all_in_cost", 2).alias("all_in_cost"),
            rounded("media_spend", 2).alias("media_spend"),
            rounded(safe_ratio(profit(patients), "all_in_cost"), 4).alias("roi"),
            rounded(safe_ratio("all_in_cost", patients), 2).alias(
                "cost_per_online_new_patient"
            ),
            rounded(profit(patients), 2).alias("marketing_profitability"),
            rounded(safe_ratio("media_spend", leads), 2).alias("blended_cpl"),
        )
    )


def select_overview(kpis: DataFrame) -> DataFrame:
    """Select each tenant's overview-level KPIs."""
    overview = kpis.where(col("level") == "overview")
    return overview.select("tenant_id", "reporting_month", *KPI_METRICS)


def topline_cards(kpis: DataFrame, referral_shares: DataFrame) -> DataFrame:
    """Return the five KPI cards shown at the top of the overview and market pages.

    The two referral shares come from intake-level records and are null for tenants that have none.
    """
    join_key = ["tenant_id", "level", "market", "reporting_month"]
    shares = referral_shares.withColumnRenamed("month", "reporting_month")
    return (
        kpis.where(col("level").isin(*SUMMARY_LEVELS))
        .join(shares, join_key, "left")
        .select(
            *join_key,
            "roi",
            "online_new_patients",
            "online_pct_of_self_referrals",
            "self_referrals_pct_of_total",
            "cost_per_online_new_patient",
        )
    )


def compare_with_benchmark(
    kpis: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each KPI row's cost per lead with the industry benchmark."""
    cpl, gap = col("blended_cpl"), col("gap")
    verdict = when(gap > 0, "above").when(gap < 0, "below").when(gap == 0, "equal")
    return kpis.select(
        "tenant_id",
        *LEVEL_KEY,
        cpl,
        rounded(cpl - settings.benchmark_cpl, 2).alias("gap"),
        (cpl / settings.benchmark_cpl).alias("ratio"),
    ).withColumn("verdict", verdict.otherwise("undefined"))


def _explode_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Emit each row once per level, setting the rolled-up dimensions to '(all)'.

    Unlike a cube, this preserves the input partitioning.
    """

    def level_struct(level: str) -> Column:
        dimensions = [
            (col(name) if name in LEVELS[level] else lit(ALL)).alias(name)
            for name in ("market", "channel")
        ]
        return struct(lit(level).alias("level"), *dimensions)

    other_columns = [name for name in df.columns if name not in LEVEL_KEY]
    return df.select(*other_columns, inline(array(*map(level_struct, levels))))
