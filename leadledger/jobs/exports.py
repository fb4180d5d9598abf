"""File exports for consumers outside Spark. Each overwrites the previous export and is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.ledger import Ledger
from leadledger.operators.leads import match_patients, paid_conversions
from leadledger.quality.assessment import run_all_checks
from leadledger.quality.culprits import find_failure_causes, summarize_failures
from leadledger.session import get_task_slots
from leadledger.sources.tables import Tables
from leadledger.storage import layout
from leadledger.storage.scratch import materialize
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import Warehouse


def export_bundles(
    tables: Tables, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each tenant's KPI bundle as one line of JSON, with undefined metrics as null."""
    bundles = Ledger(tables, settings, reuse=["attributed"]).bundles
    return _write_export(bundles, warehouse, layout.BUNDLE_EXPORT)


def export_quality_report(
    tables: Tables, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write one JSON record per tenant and check, including checks that follow an error."""
    ledger = Ledger(
        tables, settings, reuse=["source_cells", "cells", "attributed", "kpis"]
    )
    return _write_export(run_all_checks(ledger), warehouse, layout.QUALITY_RECORDS)


def export_failures(
    tables: Tables, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each failed check as a JSON record listing its causes, and return one row per cause."""
    ledger = Ledger(
        tables, settings, reuse=["source_cells", "cells", "attributed", "kpis"]
    )
    failure_causes = materialize(find_failure_causes(ledger, run_all_checks(ledger)))
    warehouse.table(layout.FAILURE_EXPORT).replace(summarize_failures(failure_causes))
    return failure_causes


def export_conversions(
    tables: Tables, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write paid clicks that converted to patients, partitioned by tenant, for the ad platform."""
    matches = match_patients(
        tables["patient_intakes"], tables["lead_captures"], settings
    )
    conversions = paid_conversions(matches, tables["tenants"], settings)
    # Range partitioning gives most tenants one file and splits large tenants across several tasks.
    partitioned_df = conversions.repartitionByRange(
        get_task_slots(tables.spark), "tenant_id", "click_id"
    )
    return _write_export(partitioned_df, warehouse, layout.CONVERSION_EXPORT)


def _write_export(df: DataFrame, warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    table = warehouse.table(spec)
    table.replace(df)
    return table.read()
