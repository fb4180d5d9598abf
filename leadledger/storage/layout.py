"""Table specs for batch jobs. Streaming jobs define their live/ tables in their own modules."""

from leadledger.functions.numbers import MONEY_TYPE
from leadledger.operators import insights, panels
from leadledger.operators.bundle import BUNDLE_SCHEMA
from leadledger.operators.kpis import KPI_METRICS_SCHEMA
from leadledger.quality.report import RECORD_SCHEMA
from leadledger.sources import schemas
from leadledger.sources.sheets import SHEET_MONEY_TYPE
from leadledger.storage.table import TableSpec

_TRAFFIC_SCHEMA = """
    date date, channel_group string, city string, source string, medium string, sessions bigint,
    users bigint, conversions double, event_count bigint
"""
_SUMMARY_SCHEMA = """
    line_no int, year int, month int, market string, new_patients_online double,
    total_leads double, paid_conversions double, organic_conversions double
"""
_FACT_SCHEMA = """
    tenant_id bigint, period string, period_start date, month string, market string,
    channel string, sessions bigint, leads double, spend decimal(28,6), clicks bigint,
    impressions bigint
"""
_ATTRIBUTED_SCHEMA = f"""
    {_FACT_SCHEMA}, media_spend double, agency_fee double, all_in_cost double, online_lead_share double,
    attributed_patients double, attribution_method string
"""
_LEVEL_SCHEMA = "level string, market string, channel string"
_PROPERTY_KEY = ("tenant_id", "property")

# Control and staging

CONTROL = TableSpec("control", schemas.CONTROL_LOG, key=("tenant_id", "field"))
STAGED_TRAFFIC = TableSpec(
    "staging/web_traffic",
    schemas.WEB_TRAFFIC_SCHEMA,
    key=_PROPERTY_KEY,
    bucket_label="city",
)
STAGED_ADS = TableSpec(
    "staging/ad_spend", schemas.AD_SPEND_SCHEMA, bucket_label="campaign_name"
)
STAGED_SHEETS = TableSpec(
    "staging/sheets", schemas.SHEET_FILES_SCHEMA, key=("tenant_id", "tab")
)
SEEDED_OUTCOMES = TableSpec("staging/monthly_outcomes", schemas.MONTHLY_OUTCOMES_SCHEMA)
STAGED_SUMMARY = TableSpec("staging/summary", f"tenant_id bigint, {_SUMMARY_SCHEMA}")
REJECTED_SUMMARIES = TableSpec(
    "staging/refused_summaries",
    "tenant_id bigint, file_id bigint, missing_columns array<string>",
)
QUARANTINE = TableSpec(
    "staging/quarantine",
    """source string, record_id bigint, row_no int, field string, tenant_id bigint, reason string,
    raw_value string""",
    key=("source", "record_id"),
)

# Sheet tabs as typed tables

TRAFFIC_TABS = TableSpec(
    "tabs/traffic", f"tenant_id bigint, tab string, {_TRAFFIC_SCHEMA}"
)
ADS_TABS = TableSpec(
    "tabs/ads",
    f"""tenant_id bigint, tab string, date date, campaign_name string, clicks bigint,
    impressions bigint, cost {SHEET_MONEY_TYPE}, conversions double""",
)
SUMMARY_TABS = TableSpec(
    "tabs/summary", f"tenant_id bigint, tab string, {_SUMMARY_SCHEMA}"
)

# Per-run snapshots, stored under snapshots/run_date=<day>/

RAW_TABLES = {
    name: TableSpec(
        f"raw/{name}",
        schemas.SCHEMAS_BY_TABLE[name].replace(MONEY_TYPE, SHEET_MONEY_TYPE),
    )
    for name in ("web_traffic", "ad_spend", "monthly_outcomes")
}
FACT_SNAPSHOT = TableSpec("transformed/fact", _FACT_SCHEMA)
ATTRIBUTED_SNAPSHOT = TableSpec("transformed/attributed", _ATTRIBUTED_SCHEMA)
QUALITY_RECORDS = TableSpec("quality/checks", RECORD_SCHEMA, format="json")
DIAGNOSTICS = TableSpec(
    "quality/diagnostics",
    "tenant_id bigint, diagnostic string, subject string, observed double",
)
RUN_OUTCOMES = TableSpec(
    "quality/outcomes",
    """tenant_id bigint, outcome string, warnings bigint, reporting_month string, roi double,
    online_new_patients double, cost_per_online_new_patient double, reason string, notice string""",
    format="json",
)

# Published metrics

PUBLISHED_KPIS = TableSpec(
    "published/kpis",
    f"tenant_id bigint, {_LEVEL_SCHEMA}, reporting_month string, {KPI_METRICS_SCHEMA}",
)
PUBLISHED_BUNDLES = TableSpec("published/bundles", f"tenant_id bigint, {BUNDLE_SCHEMA}")
PUBLISHED_INSIGHTS = TableSpec("published/insights", insights.SCHEMA)
SITE_PANELS = TableSpec("published/panels", panels.SCHEMA)
SITE_FOLDER = "published/site"
SITE_PAGES = TableSpec(
    "published/pages",
    """tenant_id bigint, market string, channel string, path string, state string, quality string,
    file string""",
)

# Exports

BUNDLE_EXPORT = TableSpec("exports/kpi_bundles", BUNDLE_SCHEMA, key=(), format="json")
FAILURE_EXPORT = TableSpec(
    "quality/failures",
    "tenant_id bigint, source string, check_name string, severity string, detail string",
    format="json",
)
CONVERSION_EXPORT = TableSpec(
    "exports/offline_conversions",
    """tenant_id bigint, click_id string, conversion_time timestamp, campaign_name string,
    conversion_value decimal(12,2)""",
    partition_by=("tenant_id",),
    format="json",
)

# Incrementally updated history

TRAFFIC_HISTORY = TableSpec(
    "history/web_traffic",
    f"tenant_id bigint, property string, {_TRAFFIC_SCHEMA}, origin string",
    key=(*_PROPERTY_KEY, "date"),
)
AD_HISTORY = TableSpec(
    "history/ad_spend", schemas.AD_SPEND_SCHEMA, key=("tenant_id", "date")
)
ATTRIBUTION = TableSpec(
    "history/attributed",
    f"{_ATTRIBUTED_SCHEMA}, written_by string",
    key=("tenant_id", "month"),
)
ATTRIBUTION_BASIS = TableSpec(
    "history/attributed_basis",
    "tenant_id bigint, month string, loads bigint, figures bigint",
    key=("tenant_id", "month"),
)
RESTATED_FACT = TableSpec("history/restated_fact", _FACT_SCHEMA)
KPI_HISTORY = TableSpec(
    "history/kpis",
    f"tenant_id bigint, month string, {_LEVEL_SCHEMA}, complete boolean, {KPI_METRICS_SCHEMA}",
    key=("tenant_id", "month"),
    partition_by=("month",),
)
