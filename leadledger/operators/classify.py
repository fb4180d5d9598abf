"""Classify traffic and ad rows into markets using each tenant's priority-ordered rules.

A row's label is the text the rules are matched against: the city for traffic, or the campaign
name for ads. DataFrames to classify need a `label` column and a `secondary` flag, which marks
rows from the secondary web property that a tenant may pin to a single market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, contains, expr, get, lit, lower, when

from leadledger.config import (
    DEFAULT_SETTINGS,
    PENDING_STATUS,
    SECONDARY_PROPERTY,
    UNCLASSIFIED,
    Settings,
)
from leadledger.functions.columns import evaluate_once
from leadledger.functions.dates import period_labels, week_start
from leadledger.functions.marketing import (
    campaign_type,
    channel_of,
    has_word,
    is_branded,
)
from leadledger.functions.numbers import finite_or_zero, or_zero
from leadledger.functions.text import or_empty
from leadledger.operators.joins import materialize_if_small, skew_join
from leadledger.operators.token_index import join_first_match
from leadledger.sources.schemas import BUCKET_LABEL

LABEL_KEY = ("tenant_id", "secondary", "label")


def build_market_rules(
    markets: DataFrame, tenants: DataFrame | None = None
) -> DataFrame:
    """Build one row per tenant with its active `rules` in priority order and `secondary_market`.

    The size of the array is bounded by the tenant's configuration, not by its data volume.
    """
    active_tokens = (
        f"filter(tokens, token -> token != '' AND NOT status <=> '{PENDING_STATUS}')"
    )
    rule_rows = markets.selectExpr(
        "tenant_id",
        f"transform({active_tokens}, token -> struct(priority, market, lower(token) AS token)) AS rules",
        "string(NULL) AS secondary_market",
    )
    if tenants is not None:
        rule_rows = rule_rows.union(
            tenants.selectExpr("tenant_id", "NULL", "secondary_market")
        )
    rules = rule_rows.groupBy("tenant_id").agg(
        expr("sort_array(flatten(collect_list(rules))) AS rules"),
        expr("max(secondary_market) AS secondary_market"),
    )
    return materialize_if_small(rules)


def with_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join labelled rows to their tenant's rules and add `lower_label` for `matching_rules`."""
    joined = skew_join(df, rules, ["tenant_id"], "left")
    return joined.withColumn("lower_label", lower("label"))


def matching_rules(whole_words: bool) -> Column:
    """Return the rules whose token occurs in the row's label, in priority order."""
    contains_token = has_word if whole_words else contains
    return F.filter(
        "rules", lambda rule: contains_token(col("lower_label"), rule["token"])
    )


def first_matching_market(rules: Column) -> Column:
    """Return the market of the first rule in the array, or 'unclassified' if there is none."""
    return coalesce(get(rules, 0)["market"], lit(UNCLASSIFIED))


def match_market(
    df: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `market`, using the pinned market if any, else the first rule that matches the label."""
    pinned_market = when(col("secondary"), col("secondary_market"))
    joined, matched_market = join_first_match(df, rules, settings.whole_word_tokens)
    market = coalesce(pinned_market, matched_market, lit(UNCLASSIFIED)).alias("market")
    # Project first so the expression gets codegen; inside a generator it would be interpreted.
    classified = joined.select(*df.columns, market)
    return classified.withColumn("market", evaluate_once(col("market")))


def label_traffic(
    traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the label and channel to traffic rows, and clean `sessions` and `leads` for summing."""
    return traffic.withColumns(
        {
            "secondary": col("property").eqNullSafe(SECONDARY_PROPERTY),
            "label": _label_column(traffic, "city"),
            "channel": channel_of("channel_group", settings),
            "sessions": or_zero("sessions"),
            "leads": finite_or_zero("conversions"),
        }
    )


def label_ads(ads: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the label and paid channel to ad rows, and clean their metrics for summing."""
    return ads.withColumns(
        {
            "secondary": lit(False),
            "label": _label_column(ads, "campaign_name"),
            "channel": lit(settings.paid_channel),
            "clicks": or_zero("clicks"),
            "impressions": or_zero("impressions"),
            "cost": or_zero("cost"),
            "conversions": finite_or_zero("conversions"),
        }
    )


def classify_traffic(
    traffic: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign a market, channel and week to every traffic row."""
    return _with_week(
        match_market(label_traffic(traffic, settings), rules, settings)
    ).select(
        "tenant_id",
        "property",
        "date",
        "city",
        "channel_group",
        "market",
        "channel",
        "period",
        "period_start",
        "month",
        "sessions",
        "leads",
    )


def classify_ads(
    ads: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign a market, brand flag, campaign type and week to every campaign-day row."""
    return _with_week(match_market(label_ads(ads, settings), rules, settings)).select(
        "tenant_id",
        "date",
        "campaign_name",
        "market",
        is_branded("campaign_name").alias("is_branded"),
        campaign_type("campaign_name").alias("campaign_type"),
        "period",
        "period_start",
        "month",
        "clicks",
        "impressions",
        "cost",
        "conversions",
    )


def has_date_and_market(date_col: str = "date") -> Column:
    """Check that a row has the date and classified market required by the fact table."""
    return col(date_col).isNotNull() & (col("market") != UNCLASSIFIED)


def _label_column(df: DataFrame, fallback_col: str) -> Column:
    """Use the staged label column if present, since only that column preserves bucketing."""
    return col(BUCKET_LABEL) if BUCKET_LABEL in df.columns else or_empty(fallback_col)


def _with_week(df: DataFrame) -> DataFrame:
    with_period_start = df.withColumn("period_start", week_start("date"))
    return with_period_start.withColumns(period_labels("period_start"))
