"""Run all data quality checks and determine which tenants can be published."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    when,
)

from leadledger.config import ERROR, Settings
from leadledger.functions.markup import as_currency, as_number, as_percent
from leadledger.functions.text import trimmed
from leadledger.ledger import Ledger
from leadledger.operators.control import DASHBOARD_URL, source_freshness
from leadledger.operators.joins import filter_to_tenants
from leadledger.quality.ingestion import COLUMNS_PRESENT, ingestion_checks
from leadledger.quality.output import output_checks
from leadledger.quality.report import as_records, summarize
from leadledger.quality.transform import transform_checks
from leadledger.session import run_concurrently
from leadledger.sources.sheets import SECONDARY_TAB, missing_tab_columns
from leadledger.storage.scratch import materialize

PUBLISHED = "published"
HEADLINE_COLUMNS = (
    "reporting_month",
    "roi",
    "online_new_patients",
    "cost_per_online_new_patient",
)


def check_inputs(ledger: Ledger, *gate_records: DataFrame) -> DataFrame:
    """Run the ingestion checks and union their report records with any upstream gate records."""
    records = as_records(ingestion_checks(ledger), "ingestion")
    return materialize(reduce(DataFrame.unionByName, gate_records, records))


def check_results(ledger: Ledger) -> DataFrame:
    """Return the transform and output check records. The ledger should reuse its cells."""
    transform_records = as_records(transform_checks(ledger), "transform", "fact")
    transform_records, output_results = run_concurrently(
        ledger.tables.spark,
        lambda: materialize(transform_records),
        lambda: output_checks(ledger.overview, ledger.tenants),
    )
    return transform_records.unionByName(as_records(output_results, "output", "kpis"))


def run_all_checks(ledger: Ledger) -> DataFrame:
    """Return the records of all three check layers. The ledger should reuse its source cells."""
    ledger.prepare("source_cells")
    input_records, result_records = run_concurrently(
        ledger.tables.spark, lambda: check_inputs(ledger), lambda: check_results(ledger)
    )
    return input_records.unionByName(result_records)


def check_producer_freshness(
    state: DataFrame, as_of: datetime, settings: Settings
) -> DataFrame:
    """Return one report record per tenant and gating producer, passing only if it is fresh."""
    freshness = source_freshness(state, as_of, settings)
    gating_producers = freshness.where(
        col("producer").isin(list(settings.gating_producers))
    )
    error = when(
        col("verdict") != "fresh",
        format_string("%s, last status '%s'", "verdict", "status"),
    )
    return _build_gate_records(
        gating_producers, "freshness", "producer_fresh", col("producer"), error
    )


def check_source_completeness(
    tenants: DataFrame,
    traffic_pulls: DataFrame,
    ad_pulls: DataFrame,
    summaries: DataFrame,
) -> DataFrame:
    """Return report records that flag incomplete pulls and missing or malformed summary sheets."""

    def build_records(df: DataFrame, source: Column, error: Column) -> DataFrame:
        tenant_rows = filter_to_tenants(df, tenants)
        return _build_gate_records(
            tenant_rows, "source", "source_readable", source, error
        )

    pull_error = when(col("failed"), "the latest pull is incomplete")
    sheet_error = when(isnull("file_id"), "there is no sheet").otherwise(
        _missing_columns_message()
    )
    return (
        build_records(
            tenants.join(summaries, "tenant_id", "left"), lit("summary"), sheet_error
        )
        .unionByName(build_records(traffic_pulls, col("property"), pull_error))
        .unionByName(build_records(ad_pulls, lit("ads"), pull_error))
    )


def check_summary_schema(tenants: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return report records that flag non-empty staged summaries with missing columns."""
    error = when(size("lines") > 0, _missing_columns_message())
    tenant_summaries = filter_to_tenants(summaries, tenants)
    return _build_gate_records(
        tenant_summaries, "source", COLUMNS_PRESENT, col("tab"), error
    )


def check_sheet_tabs(tenants: DataFrame, tabs: DataFrame) -> DataFrame:
    """Return report records that flag missing sheet tabs and tabs with missing columns.

    The secondary traffic tab is required only for tenants that set a `secondary_market`.
    """
    is_required = (col("tab") != SECONDARY_TAB) | isnotnull("secondary_market")
    error = when(
        (col("status") == "missing_tab") & is_required, "the tab is missing"
    ).when(col("status") == "missing_columns", _missing_columns_message())
    tenant_tabs = tabs.drop("lines").distinct().join(tenants, "tenant_id")
    return _build_gate_records(
        tenant_tabs, "source", COLUMNS_PRESENT, col("tab"), error
    )


def decide_outcomes(
    records: DataFrame, ledger: Ledger, state: DataFrame | None = None
) -> DataFrame:
    """Return each tenant's `outcome`, with its headline KPIs or the `reason` it was halted.

    `notice` summarizes the outcome as a notification message for the tenant's maintainers.
    It includes the dashboard URL if the control `state` has one.
    """
    online_shares = ledger.referral_shares.where(col("level") == "overview").select(
        "tenant_id",
        col("month").alias("reporting_month"),
        "online_pct_of_self_referrals",
    )
    if state is None:
        state = ledger.tenants.withColumn(DASHBOARD_URL, lit(None).cast("string"))
    halted_at = col("halted_at")
    outcome = (
        when(halted_at.isNull(), PUBLISHED)
        .when(halted_at == "freshness", "stale")
        .otherwise(concat(halted_at, lit("_failed")))
    )
    return (
        summarize(records)
        .join(ledger.tenants.select("tenant_id", "tenant_name"), "tenant_id")
        .join(state.select("tenant_id", DASHBOARD_URL), "tenant_id", "left")
        .join(ledger.overview, "tenant_id", "left")
        .join(online_shares, ["tenant_id", "reporting_month"], "left")
        .select(
            "tenant_id",
            outcome.alias("outcome"),
            *[
                when(halted_at.isNull(), col(c)).alias(c)
                for c in ("warnings", *HEADLINE_COLUMNS)
            ],
            halted_at,
            "reason",
            _notification_message().alias("notice"),
        )
    )


def _build_gate_records(
    df: DataFrame, stage: str, check_name: str, source: Column, error: Column
) -> DataFrame:
    """Build one error-severity report record per row, failing where `error` is not null."""
    checks = df.select(
        "tenant_id",
        source.alias("source"),
        lit(check_name).alias("check_name"),
        error.isNull().alias("passed"),
        lit(ERROR).alias("severity"),
        coalesce(error, lit("ok")).alias("detail"),
    )
    return as_records(checks, stage)


def _missing_columns_message() -> Column:
    missing = missing_tab_columns()
    message = concat(lit("the sheet lacks "), array_join(missing, ", "))
    return when(size(missing) > 0, message)


def _notification_message() -> Column:
    kpi_text = format_string(
        "%s: ROI %s, %s new patients at %s each",
        "reporting_month",
        as_percent(col("roi")),
        as_number(col("online_new_patients"), 1),
        as_currency(col("cost_per_online_new_patient")),
    )
    online_share = col("online_pct_of_self_referrals")
    online_text = format_string("%s of self-referrals online", as_percent(online_share))
    kpi_text = concat_ws(", ", kpi_text, when(online_share.isNotNull(), online_text))
    status_text = (
        when(isnotnull("halted_at"), concat(lit("was not refreshed: "), "reason"))
        .when(isnull("reporting_month"), "was refreshed, but has no figures yet")
        .otherwise(concat(lit("was refreshed for "), kpi_text))
    )
    message = format_string(
        "%s %s. Checks: %d, errors: %d, warnings: %d.",
        "tenant_name",
        status_text,
        "checks",
        "errors",
        "warnings",
    )
    dashboard_url = nullif(trimmed(DASHBOARD_URL), lit(""))
    return concat_ws(" Dashboard: ", message, dashboard_url)
