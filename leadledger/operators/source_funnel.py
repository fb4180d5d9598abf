"""Monthly funnel from leads to confirmed patients and revenue, by channel, source and campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from leadledger.config import ALL, DEFAULT_SETTINGS, Settings
from leadledger.functions.numbers import or_zero, ratio, sum_columns
from leadledger.functions.text import is_non_empty
from leadledger.operators.contacts import NOT_SET, normalize_utm_tag
from leadledger.operators.joins import skew_join
from leadledger.operators.leads import filter_matched_intakes, deduplicate_leads

# Grouping dimensions for each rollup level, in addition to channel.
LEVELS = {"channel": (), "source": ("source",), "campaign": ("source", "campaign_name")}


def build_source_funnel(
    leads: DataFrame,
    matches: DataFrame,
    tenants: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate leads, converted leads, patients and revenue at each level in LEVELS.

    Patients are counted in the month of their matched lead, so counts are additive across levels.
    Unmatched patients are excluded. Revenue is null for tenants without settings.
    """
    patient_counts = (
        filter_matched_intakes(matches)
        .groupBy("lead_id")
        .agg(count("*").alias("patients"))
    )
    campaign = when(is_non_empty("campaign_name"), col("campaign_name")).otherwise(
        NOT_SET
    )
    dimensions = normalize_utm_tag("utm_source").alias("source"), campaign.alias(
        "campaign_name"
    )
    campaign_counts = (
        deduplicate_leads(leads, settings)
        .join(patient_counts, "lead_id", "left")
        .groupBy("tenant_id", "month", "channel", *dimensions)
        .agg(
            count("*").alias("leads"),
            count("patients").alias("converted_leads"),
            or_zero(F.sum("patients")).alias("patients"),
        )
    )

    def build_grouping_key(level: str) -> Column:
        level_dimensions = [
            (col(name) if name in LEVELS[level] else lit(ALL)).alias(name)
            for name in LEVELS["campaign"]
        ]
        return struct(lit(level).alias("level"), "channel", *level_dimensions)

    count_columns = ("leads", "converted_leads", "patients")
    rollup = (
        campaign_counts.select(
            "tenant_id",
            "month",
            *count_columns,
            inline(array(*map(build_grouping_key, LEVELS))),
        )
        .groupBy("tenant_id", "month", "level", "channel", *LEVELS["campaign"])
        .agg(*sum_columns(*count_columns))
    )
    revenue_rates = tenants.select("tenant_id", "revenue_per_patient")
    return skew_join(rollup, revenue_rates, ["tenant_id"], "left").select(
        *rollup.columns,
        ratio("converted_leads", "leads").alias("conversion_rate"),
        (col("patients") * col("revenue_per_patient"))
        .cast("decimal(28,2)")
        .alias("revenue"),
    )
