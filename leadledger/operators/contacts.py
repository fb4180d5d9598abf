"""Contact-level metrics. Leads are deduplicated into contacts by their email key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from leadledger.config import ALL, DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import hours_between, utc_day, utc_month, week_start
from leadledger.functions.marketing import channel_of
from leadledger.functions.text import is_non_empty, normalized_key
from leadledger.operators.ordering import as_of_join
from leadledger.storage.scratch import materialize

CONTACT_KEY = ("tenant_id", "email_key")
NOT_SET = "(not set)"

# HLL sketches with 2^14 registers have a 0.8% standard error and are near-exact at low cardinality.
_HLL_LG_CONFIG_K = 14


def normalize_utm_tag(tag: Column | str) -> Column:
    """Normalize a UTM tag for comparison, replacing blank values with '(not set)'."""
    key = normalized_key(tag)
    return when(key == "", NOT_SET).otherwise(key)


def new_contacts_by_utm(leads: DataFrame) -> DataFrame:
    """Count new and returning contacts by the week, UTM source and medium of their first lead."""
    first_lead = F.min(struct("captured_at", "lead_id", "utm_source", "utm_medium"))
    contacts = (
        leads.where(is_non_empty("email_key"))
        .groupBy(*CONTACT_KEY)
        .agg(
            first_lead.alias("first"),
            (F.min("lead_id") != F.max("lead_id")).alias("returned"),
        )
    )
    return contacts.groupBy(
        "tenant_id",
        week_start(utc_day("first.captured_at")).alias("period_start"),
        normalize_utm_tag("first.utm_source").alias("utm_source"),
        normalize_utm_tag("first.utm_medium").alias("utm_medium"),
    ).agg(
        count("*").alias("new_contacts"),
        count_if("returned").alias("returning_contacts"),
    )


def estimate_unique_contacts(
    leads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct contacts per month and channel, with rollups over either or both.

    Distinct counts are not additive, but HLL sketches are mergeable: they are built once at the
    finest grain and unioned to produce the rollups.
    """
    sketches = (
        leads.where(is_non_empty("email_key"))
        .groupBy(
            "tenant_id",
            utc_month("captured_at").alias("month"),
            channel_of("channel_group", settings).alias("channel"),
        )
        .agg(hll_sketch_agg("email_key", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        sketches.withColumn("month", explode(array("month", lit(ALL))))
        .withColumn("channel", explode(array("channel", lit(ALL))))
        .groupBy("tenant_id", "month", "channel")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("contacts"))
    )


def compute_reactivation_engagement(
    sends: DataFrame,
    addresses: DataFrame,
    intakes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the emails sent (`mails`) and lapsed-patient engagement for each email sequence.

    A recipient is lapsed if their latest intake was at least `lapse_days` before the send, which
    excludes recent patients and leads with no intake. Opens and clicks are counted independently
    and ignored if timestamped before the send. A lapsed patient counts as returned if they have
    another intake within `return_days` after the send, whether or not they opened the email.
    """
    valid_addresses = addresses.where(is_non_empty("email_key"))
    visits = valid_addresses.join(intakes, ["tenant_id", "intake_id"]).select(
        *CONTACT_KEY, "intake_at"
    )
    visits = materialize(visits.distinct())

    def join_nearest_visit(emails: DataFrame, forward: bool) -> DataFrame:
        time_cols = "sent_at", "intake_at"
        return as_of_join(
            emails, visits, CONTACT_KEY, *time_cols, col("intake_at"), forward
        )

    emails = sends.select(
        "send_id",
        *CONTACT_KEY,
        "sent_at",
        normalized_key("sequence_name").alias("sequence_name"),
        (col("opened_at") >= col("sent_at")).alias("openers"),
        (col("clicked_at") >= col("sent_at")).alias("clickers"),
    )
    emails, sequence_key = materialize(emails.distinct()), [
        "tenant_id",
        "sequence_name",
    ]
    has_lapsed = hours_between("match", "sent_at") >= 24 * settings.lapse_days
    lapsed_sends = join_nearest_visit(
        emails.where(is_non_empty("email_key")), forward=False
    ).where(has_lapsed)
    has_returned = hours_between("sent_at", "match") <= 24 * settings.return_days
    flag_cols = ["openers", "clickers", "returned_patients"]
    patient_counts = (
        join_nearest_visit(materialize(lapsed_sends.drop("match")), forward=True)
        .withColumn("returned_patients", has_returned)
        .groupBy(*sequence_key, "email_key")
        .agg(*[bool_or(name).alias(name) for name in flag_cols])
        .groupBy(*sequence_key)
        .agg(
            count("*").alias("lapsed_patients"),
            *[count_if(c).alias(c) for c in flag_cols],
        )
    )
    send_counts = emails.groupBy(*sequence_key).agg(count("*").alias("mails"))
    return send_counts.join(patient_counts, sequence_key, "left").fillna(0)
