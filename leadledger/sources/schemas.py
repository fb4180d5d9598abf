"""Schemas of the input tables."""

TENANTS_SCHEMA = """
    tenant_id bigint, tenant_name string, revenue_per_patient decimal(12,2),
    monthly_fee decimal(12,2), trend_window int, secondary_market string, account_filter string
"""
MARKETS_SCHEMA = (
    "tenant_id bigint, market string, priority int, status string, tokens array<string>"
)
WEB_TRAFFIC_SCHEMA = """
    tenant_id bigint, property string, date date, channel_group string, city string, source string,
    medium string, sessions bigint, users bigint, conversions double, event_count bigint,
    loaded_at timestamp
"""
AD_SPEND_SCHEMA = """
    tenant_id bigint, date date, campaign_name string, clicks bigint, impressions bigint,
    cost decimal(18,6), conversions double, loaded_at timestamp
"""
MONTHLY_OUTCOMES_SCHEMA = """
    row_id bigint, tenant_id bigint, year string, month string, market string,
    new_patients_online string, total_leads string, paid_conversions string,
    organic_conversions string
"""
SHEET_FILES_SCHEMA = "file_id bigint, tenant_id bigint, tab string, uploaded_at timestamp, content string"
TRAFFIC_PAGES_SCHEMA = """
    page_id bigint, tenant_id bigint, property string, fetched_at timestamp, http_status int,
    body string
"""
CAMPAIGN_BATCHES_SCHEMA = (
    "batch_id bigint, tenant_id bigint, fetched_at timestamp, body string"
)
CONTROL_LOG = "entry_id bigint, tenant_id bigint, written_at timestamp, field string, value string"
LEAD_CAPTURES = """
    lead_id bigint, tenant_id bigint, captured_at timestamp, event_name string, click_id string,
    email_key string, phone_key string, channel_group string, utm_source string, utm_medium string,
    campaign_name string, device string, pages_viewed int, seconds_on_site int,
    qualified_at timestamp
"""
PATIENT_INTAKES = """
    intake_id bigint, tenant_id bigint, intake_at timestamp, market string,
    referral_category string, click_id string
"""
REFERRAL_TREE = "category string, parent string"
INTAKE_CONTACTS = "intake_id bigint, tenant_id bigint, email_key string"
MAIL_SENDS = """
    send_id bigint, tenant_id bigint, email_key string, sequence_name string, step int,
    sent_at timestamp, opened_at timestamp, clicked_at timestamp
"""

SCHEMAS_BY_TABLE = {
    "tenants": TENANTS_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "web_traffic": WEB_TRAFFIC_SCHEMA,
    "ad_spend": AD_SPEND_SCHEMA,
    "monthly_outcomes": MONTHLY_OUTCOMES_SCHEMA,
    "sheet_files": SHEET_FILES_SCHEMA,
    "traffic_pages": TRAFFIC_PAGES_SCHEMA,
    "campaign_batches": CAMPAIGN_BATCHES_SCHEMA,
    "control_log": CONTROL_LOG,
    "lead_captures": LEAD_CAPTURES,
    "patient_intakes": PATIENT_INTAKES,
    "referral_tree": REFERRAL_TREE,
    "intake_contacts": INTAKE_CONTACTS,
    "mail_sends": MAIL_SENDS,
}

# Staged traffic and ads are bucketed by tenant and these two additional columns.
BUCKET_LABEL = "bucket_label"
BUCKET_SLICE = "bucket_slice"

# Columns of each source after staging.
TRAFFIC_COLUMNS = (
    "date",
    "channel_group",
    "city",
    "source",
    "medium",
    "sessions",
    "users",
    "conversions",
    "event_count",
)
AD_COLUMNS = ("date", "campaign_name", "clicks", "impressions", "cost", "conversions")
SUMMARY_MEASURES = (
    "new_patients_online",
    "total_leads",
    "paid_conversions",
    "organic_conversions",
)
SUMMARY_COLUMNS = ("year", "month", "market", *SUMMARY_MEASURES)

# Required columns of each staged table. The fact table does not use the other traffic columns.
REQUIRED_COLUMNS = {
    "web_traffic": ("date", "channel_group", "city", "sessions", "conversions"),
    "ad_spend": AD_COLUMNS,
    "monthly_outcomes": SUMMARY_COLUMNS,
}
