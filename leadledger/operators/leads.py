"""Lead-level deduplication, patient matching and conversion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import hours_between, utc_month
from leadledger.functions.marketing import channel_of
from leadledger.functions.numbers import finite_or_zero, money_sum, or_zero, ratio
from leadledger.functions.text import is_non_empty, normalized_key
from leadledger.operators.joins import skew_join
from leadledger.operators.ordering import as_of_join
from leadledger.operators.quantiles import exact_quantiles

CLICK_KEY = ("tenant_id", "click_id")


def deduplicate_leads(
    leads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate leads by `lead_id` and add `channel` and the UTC `month`."""
    return leads.dropDuplicates(["lead_id"]).withColumns(
        {
            "channel": channel_of("channel_group", settings),
            "month": utc_month("captured_at"),
        }
    )


def deduplicate_intakes(intakes: DataFrame) -> DataFrame:
    """Deduplicate intakes by `intake_id`, normalize `market` and add the UTC `month`."""
    return intakes.dropDuplicates(["intake_id"]).withColumns(
        {"market": normalized_key("market"), "month": utc_month("intake_at")}
    )


def match_patients(
    intakes: DataFrame, leads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each intake to the latest lead with the same click ID at or before the intake time.

    `lead_id`, `channel`, `campaign_name`, `email_key` and `lag_hours` are null without a match.
    """
    # The as-of join picks one lead per intake, so redelivered leads need no deduplication.
    lead_payload = struct(
        "lead_id",
        "captured_at",
        channel_of("channel_group", settings).alias("channel"),
        "campaign_name",
        "email_key",
    )
    tracked_leads = leads.where(is_non_empty("click_id"))
    # Redelivered intakes are exact duplicates, so a plain hash aggregation removes them.
    patients = intakes.select("intake_id", *CLICK_KEY, "intake_at", "market").distinct()
    return as_of_join(
        patients, tracked_leads, CLICK_KEY, "intake_at", "captured_at", lead_payload
    ).select(
        "intake_id",
        *CLICK_KEY,
        "intake_at",
        utc_month("intake_at").alias("month"),
        normalized_key("market").alias("market"),
        "match.lead_id",
        "match.channel",
        "match.campaign_name",
        "match.email_key",
        hours_between("match.captured_at", "intake_at").alias("lag_hours"),
    )


def filter_matched_intakes(matches: DataFrame) -> DataFrame:
    """Return the intakes that were matched to a lead."""
    return matches.where(col("lead_id").isNotNull())


def campaign_patient_cost(ads: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute media metrics, matched patients and media cost per patient for each named campaign."""
    patients = filter_matched_intakes(matches).select(
        "tenant_id", "campaign_name", "intake_id"
    )
    return (
        ads.unionByName(patients, allowMissingColumns=True)
        .where(is_non_empty("campaign_name"))
        .groupBy("tenant_id", "campaign_name")
        .agg(
            money_sum("cost").alias("spend"),
            or_zero(F.sum("clicks")).alias("clicks"),
            F.sum(finite_or_zero("conversions")).alias("leads"),
            count("intake_id").alias("patients"),
        )
        .withColumn("cost_per_patient", ratio("spend", "patients"))
    )


def paid_conversions(
    matches: DataFrame, tenants: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per paid click that converted to a patient, timestamped at its first intake."""
    first_intake = F.min(struct("intake_at", "intake_id", "campaign_name")).alias(
        "first"
    )
    clicks = (
        matches.where(col("channel") == settings.paid_channel)
        .groupBy(*CLICK_KEY)
        .agg(first_intake)
    )
    conversion_values = tenants.select(
        "tenant_id", col("revenue_per_patient").alias("conversion_value")
    )
    return skew_join(clicks, conversion_values, ["tenant_id"]).select(
        *CLICK_KEY,
        col("first.intake_at").alias("conversion_time"),
        "first.campaign_name",
        "conversion_value",
    )


def compute_qualification_timing(
    leads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute lead counts and median and p90 hours to qualification per tenant, month and channel."""
    keys = ["tenant_id", "month", "channel"]
    hours = hours_between("captured_at", "qualified_at")
    wait_times = deduplicate_leads(leads, settings).select(
        *keys, when(hours >= 0, hours).alias("wait")
    )
    counts = wait_times.groupBy(*keys).agg(
        count("*").alias("leads"), count("wait").alias("qualified")
    )
    quantiles = exact_quantiles(
        wait_times, keys, "wait", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return counts.join(quantiles, keys, "left")
