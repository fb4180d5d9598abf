"""Queries that run an end-to-end refresh or publish its metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger import Cadence, Ledger, Settings, Tables, Warehouse
from leadledger.config import DEFAULT_SETTINGS
from leadledger.functions.dates import as_utc
from leadledger.jobs.exports import export_bundles
from leadledger.operators.bundle import flatten_bundle_metrics
from leadledger.plans import AS_OF
from leadledger.quality.assessment import HEADLINE_COLUMNS, run_all_checks
from leadledger.session import run_concurrently
from leadledger.storage import layout
from leadledger.storage.scratch import materialize

_OUTCOME_COLUMNS = ("tenant_id", "outcome", "warnings", *HEADLINE_COLUMNS)


def kpi_bundle_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each tenant's nested KPI bundle as JSON, then read back and flatten its metrics."""
    return flatten_bundle_metrics(
        export_bundles(Tables(spark, data_dir), Warehouse(spark, output_dir))
    )
