"""Queries over individual leads and patient intakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger, Tables, Warehouse
from leadledger.jobs.exports import export_conversions
from leadledger.operators import contacts, kpis, leads, referrals
from leadledger.operators.attribution import attribute_directly
from leadledger.operators.identity import resolve_identity_groups
from leadledger.operators.source_funnel import build_source_funnel


def referral_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly new patients to every node of the referral taxonomy."""
    return referrals.rollup_taxonomy(Ledger.open(spark, data_dir).intakes)


def self_referral_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's share of monthly self-referred patients, by market and overall."""
    return referrals.self_referral_composition(Ledger.open(spark, data_dir).intakes)


def self_referral_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online share of self-referrals and their share of all patients.

    Includes a check that the totals reconcile.
    """
    return Ledger.open(spark, data_dir).referral_shares


def topline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month's ROI, patient metrics and referral shares by market."""
    ledger = Ledger.open(spark, data_dir)
    return kpis.topline_cards(ledger.kpis, ledger.referral_shares)


def patient_lead_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new patient to the originating lead by click ID."""
    return _match_patients(Tables(spark, data_dir)).drop(
        "click_id", "intake_at", "email_key"
    )


def direct_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute patients to channels by matched lead, falling back to allocation by lead share."""
    ledger = Ledger.open(spark, data_dir)
    return attribute_directly(_match_patients(ledger.tables), ledger.attributed)


def campaign_patient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's confirmed new patients and media cost per patient."""
    tables = Tables(spark, data_dir)
    return leads.campaign_patient_cost(tables["ad_spend"], _match_patients(tables))


def source_funnel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly leads, confirmed patients and revenue by channel, source and campaign."""
    tables = Tables(spark, data_dir)
    return build_source_funnel(
        tables["lead_captures"], _match_patients(tables), tables["tenants"]
    )


def offline_conversion_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export paid clicks that converted to patients for the ad platform, and read them back."""
    return export_conversions(Tables(spark, data_dir), Warehouse(spark, output_dir))


def new_contacts_by_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new contacts per week by first-touch UTM source and medium."""
    return contacts.new_contacts_by_utm(Tables(spark, data_dir)["lead_captures"])


def lead_qualification_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified leads by month and channel, with the median and p90 time to qualify."""
    return leads.compute_qualification_timing(Tables(spark, data_dir)["lead_captures"])


def reactivation_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lapsed patients who open, click and then return for each email sequence."""
    tables = Tables(spark, data_dir)
    return contacts.compute_reactivation_engagement(
        tables["mail_sends"], tables["intake_contacts"], tables["patient_intakes"]
    )


def lead_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve leads to a person or household by transitively linking shared emails and phones."""
    return resolve_identity_groups(Tables(spark, data_dir)["lead_captures"])


def _match_patients(tables: Tables) -> DataFrame:
    return leads.match_patients(tables["patient_intakes"], tables["lead_captures"])
