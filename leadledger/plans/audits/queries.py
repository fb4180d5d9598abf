"""Audit queries for investigating warnings and unexpectedly low metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadledger import Ledger, Tables
from leadledger.operators.date_windows import build_tenant_windows
from leadledger.plans import AS_OF
from leadledger.quality.reconciliation import reconcile_costs, reconcile_outcomes


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each tenant's ad cost and agency fee with the amounts in the fact table."""
    ledger = Ledger.open(spark, data_dir)
    return reconcile_costs(ledger.campaign_weeks, ledger.costed, ledger.tenants)


def outcome_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile patients and leads between the summary and the fact table by market and month."""
    ledger = Ledger.open(spark, data_dir)
    return reconcile_outcomes(
        ledger.outcomes, ledger.attributed, ledger.tables["markets"]
    )
