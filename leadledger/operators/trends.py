"""Time series for dashboard charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    collect_set,
    count,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
)

from leadledger.functions.dates import week_label
from leadledger.functions.numbers import (
    or_zero,
    rounded,
    settled,
    safe_ratio,
    sum_columns,
)
from leadledger.operators.date_windows import (
    WEEKLY,
    build_tenant_windows,
    build_week_spine,
)
from leadledger.operators.kpis import profit


def compute_monthly_roi(
    attributed: DataFrame, outcomes: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Compute new patients and ROI for each month in the fact table.

    Patient counts come only from the summary, so a month missing from it has zero patients and an
    ROI of -1.
    """
    join_keys = ["tenant_id", "month"]
    costs = attributed.groupBy(*join_keys).agg(
        F.sum("all_in_cost").alias("all_in_cost")
    )
    reported = outcomes.groupBy(*join_keys).agg(
        F.sum("new_patients_online").alias("patients")
    )
    patients = or_zero("patients")
    return (
        costs.join(tenants.select("tenant_id", "revenue_per_patient"), "tenant_id")
        .join(reported, join_keys, "left")
        .select(
            *join_keys,
            rounded(patients, 1).alias("online_new_patients"),
            rounded(safe_ratio(profit(patients), "all_in_cost"), 4).alias("roi"),
        )
    )


def sum_patients_by_channel(attributed: DataFrame) -> DataFrame:
    """Sum attributed patients by channel and month."""
    patients = rounded(F.sum("attributed_patients"), 1).alias("new_patients")
    return attributed.groupBy("tenant_id", "channel", "month").agg(patients)


def sum_spend_and_leads(fact: DataFrame) -> DataFrame:
    """Sum media spend and leads by period, truncating leads to an integer."""
    return fact.groupBy("tenant_id", "period").agg(
        bround(F.sum("spend"), 2).cast("double").alias("media_spend"),
        settled(F.sum("leads")).try_cast("bigint").alias("leads"),
    )


def profile_fact(attributed: DataFrame) -> DataFrame:
    """Compute counts, totals and chart axis values for each tenant in the attributed fact table."""
    return attributed.groupBy("tenant_id").agg(
        count("*").alias("fact_rows"),
        *[
            size(collect_set(name)).cast("bigint").alias(f"{name}_count")
            for name in ("market", "channel", "period")
        ],
        *sum_columns("media_spend", "agency_fee", "all_in_cost", "attributed_patients"),
        sort_array(collect_set("month")).alias("months"),
        sort_array(collect_set("period")).alias("periods"),
    )


def build_gap_free_series(
    fact: DataFrame, tenants: DataFrame, as_of: date
) -> DataFrame:
    """Build a zero-filled weekly series per market and channel over each tenant's trend window.

    Each series is collected into a map keyed by week, so one scan of the fact table provides both
    the series keys and their metrics.
    """
    week_entry = struct("period_start", struct("sessions", "leads", "spend"))
    series = fact.groupBy("tenant_id", "market", "channel").agg(
        map_from_entries(collect_list(week_entry)).alias("cells")
    )
    week_spine = build_week_spine(
        series.join(build_tenant_windows(tenants, as_of, kinds=[WEEKLY]), "tenant_id")
    )
    return week_spine.withColumn(
        "cell", try_element_at("cells", "period_start")
    ).select(
        "tenant_id",
        "market",
        "channel",
        "period_start",
        week_label("period_start").alias("period"),
        col("cell").isNotNull().alias("observed"),
        *[
            or_zero(f"cell.{name}").alias(name)
            for name in ("sessions", "leads", "spend")
        ],
    )
