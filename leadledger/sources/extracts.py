"""Select the latest pull of each source and extract its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, regexp_count

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import in_lookback
from leadledger.functions.text import is_non_empty
from leadledger.operators.joins import broadcast_if_small, skew_join
from leadledger.sources import campaign_reports, traffic_reports
from leadledger.sources.schemas import AD_COLUMNS, TRAFFIC_COLUMNS


def get_latest_fetches(responses: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the latest `fetched_at` per series, reading only the key columns."""
    return responses.groupBy(*series_keys).agg(F.max("fetched_at").alias("fetched_at"))


def filter_to_pulls(
    responses: DataFrame, pulls: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return the responses that belong to the given pulls."""
    join_keys = [*series_keys, "fetched_at"]
    return skew_join(
        responses, broadcast_if_small(pulls.select(*join_keys)), join_keys, "left_semi"
    )


def get_latest_responses(responses: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the responses from the latest pull of each series, without parsing their bodies."""
    return filter_to_pulls(
        responses, get_latest_fetches(responses, series_keys), series_keys
    )


def get_latest_traffic_pulls(pages: DataFrame) -> DataFrame:
    """Return each property's latest `fetched_at` and whether any page in that pull `failed`."""
    health = traffic_reports.summarize_page_health(
        get_latest_responses(pages, traffic_reports.SERIES)
    )
    return health.groupBy(*traffic_reports.PULL).agg(bool_or("failed").alias("failed"))


def get_latest_ad_pulls(batches: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return each known tenant's latest `fetched_at` and whether any batch in that pull `failed`."""
    health = campaign_reports.batch_health(
        get_latest_responses(batches, campaign_reports.SERIES)
    )
    pulls = health.groupBy(*campaign_reports.PULL).agg(
        bool_or("failed").alias("failed")
    )
    return pulls.join(tenants, "tenant_id", "left_semi")


def traffic_rows(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return all traffic report rows from the given pulls."""
    return traffic_reports.flatten_pages(
        filter_to_pulls(pages, pulls, traffic_reports.SERIES)
    )


def get_live_campaign_rows(batches: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the given pulls' campaign rows, excluding removed campaigns but keeping paused ones."""
    pull_batches = filter_to_pulls(batches, pulls, campaign_reports.SERIES)
    return campaign_reports.flatten_batches(pull_batches).where(
        col("status") != "REMOVED"
    )


def to_staged_traffic(report_rows: DataFrame) -> DataFrame:
    """Project traffic report rows to the web_traffic schema."""
    loaded_at = col("fetched_at").alias("loaded_at")
    return report_rows.select(*traffic_reports.SERIES, *TRAFFIC_COLUMNS, loaded_at)


def to_staged_ads(campaign_rows: DataFrame) -> DataFrame:
    """Project campaign rows to the ad_spend schema."""
    return campaign_rows.select(
        "tenant_id", *AD_COLUMNS, col("fetched_at").alias("loaded_at")
    )


def extract_traffic(
    pages: DataFrame, pulls: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract traffic rows within the lookback window, keeping null dates for the quality checks."""
    is_recent = in_lookback("date", "fetched_at", settings.lookback_days)
    return to_staged_traffic(
        traffic_rows(pages, pulls).where(~is_recent.eqNullSafe(False))
    )


def extract_ads(
    batches: DataFrame,
    pulls: DataFrame,
    tenants: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract daily rows for each tenant's accounts and live campaigns within the lookback window.

    A tenant's `account_filter` is an unanchored regular expression. A blank one keeps all accounts,
    and an invalid one raises rather than silently staging no spend.
    """
    filters = tenants.where(is_non_empty("account_filter")).select(
        "tenant_id", "account_filter"
    )
    # Unlike rlike, regexp_count recompiles a column-based pattern only when the pattern changes.
    matches_account = isnull("account_filter") | (
        regexp_count("account", "account_filter") > 0
    )
    campaign_rows = get_live_campaign_rows(batches, pulls)
    campaign_rows = campaign_rows.where(
        in_lookback("date", "fetched_at", settings.lookback_days)
    )
    return to_staged_ads(
        skew_join(campaign_rows, filters, ["tenant_id"], "left").where(matches_account)
    )
