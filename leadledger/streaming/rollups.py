"""Streaming rollups of traffic and spend, and the attributed fact table derived from both sources."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import UNCLASSIFIED
from leadledger.functions.dates import month_label, utc_day, week_label, week_start
from leadledger.functions.marketing import campaign_type
from leadledger.functions.numbers import money_sum, sum_columns
from leadledger.jobs.history import add_to_attribution
from leadledger.ledger import Ledger
from leadledger.operators import classify
from leadledger.operators.fact import CELL_KEY, activity
from leadledger.storage.layout import ATTRIBUTION
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import Warehouse
from leadledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    add_stored_totals,
    start_merge_stream,
)

TRAFFIC_ROLLUP = TableSpec(
    "live/traffic_weeks",
    """tenant_id bigint, period string, period_start date, market string, channel string,
    row_count bigint, sessions bigint, leads double""",
    key=CELL_KEY,
)
SPEND_ROLLUP = TableSpec(
    "live/spend_months",
    """tenant_id bigint, month string, market string, campaign_type string, spend decimal(28,6),
    clicks bigint, impressions bigint, last_date date""",
    key=("tenant_id", "month", "market", "campaign_type"),
)
LIVE_ATTRIBUTION = replace(ATTRIBUTION, name="live/attributed")


def follow_traffic(
    ledger: Ledger, warehouse: Warehouse, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts session and lead totals per week, market and channel."""
    settings = ledger.settings
    table = warehouse.table(TRAFFIC_ROLLUP)
    traffic_stream = ledger.tables.stream(
        "web_traffic", trigger_config.files_per_trigger
    )
    labeled_traffic = (
        classify.label_traffic(
            traffic_stream.where(_is_within_allowed_lateness(settings.lookback_days)),
            settings,
        )
        .withColumn("period_start", week_start("date"))
        .select(*classify.LABEL_KEY, "period_start", "channel", "sessions", "leads")
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        measures = ("row_count", "sessions", "leads")
        label_totals = batch_df.groupBy(
            *classify.LABEL_KEY, "period_start", "channel"
        ).agg(count("*").alias("row_count"), *sum_columns("sessions", "leads"))
        weekly_totals = (
            classify.match_market(label_totals, ledger.rules, settings)
            .where(col("market") != UNCLASSIFIED)
            .groupBy(*CELL_KEY)
            .agg(*sum_columns(*measures))
            .withColumn("period", week_label("period_start"))
        )
        stored_df = table.read_range("period_start", batch_df)
        table.upsert(
            add_stored_totals(weekly_totals, stored_df, CELL_KEY, measures),
            label=batch_label,
        )

    return start_merge_stream(
        labeled_traffic, merge_batch, warehouse, "traffic_rollup", trigger_config
    )


def follow_spend(
    ledger: Ledger, warehouse: Warehouse, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts ad spend totals per calendar month, market and campaign type."""
    settings = ledger.settings
    table = warehouse.table(SPEND_ROLLUP)
    ad_stream = ledger.tables.stream("ad_spend", trigger_config.files_per_trigger)
    daily_spend = classify.label_ads(
        ad_stream.where(_is_within_allowed_lateness(settings.lookback_days)), settings
    ).select(
        *classify.LABEL_KEY,
        month_label("date").alias("month"),
        col("cost").alias("spend"),
        "clicks",
        "impressions",
        col("date").alias("last_date"),
    )
    agg_exprs = [
        money_sum("spend").alias("spend"),
        *sum_columns("clicks", "impressions"),
        F.max("last_date").alias("last_date"),
    ]

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        campaign_totals = batch_df.groupBy(*classify.LABEL_KEY, "month").agg(*agg_exprs)
        monthly_totals = (
            classify.match_market(campaign_totals, ledger.token_rules, settings)
            .where(col("market") != UNCLASSIFIED)
            .withColumn("campaign_type", campaign_type("label"))
            .groupBy(*SPEND_ROLLUP.key)
            .agg(*agg_exprs)
        )
        stored_df = table.read_range("month", batch_df)
        merged_df = add_stored_totals(
            monthly_totals,
            stored_df,
            SPEND_ROLLUP.key,
            ["spend", "clicks", "impressions"],
        )
        merged_df = merged_df.withColumn(
            "last_date", greatest("last_date", "stored.last_date")
        )
        table.upsert(merged_df, label=batch_label)

    return start_merge_stream(
        daily_spend, merge_batch, warehouse, "spend_rollup", trigger_config
    )


def follow_attribution(
    ledger: Ledger, warehouse: Warehouse, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the attributed fact table as traffic and ad rows arrive independently."""
    activity_stream = activity(
        ledger.tables.stream("web_traffic", trigger_config.files_per_trigger),
        ledger.tables.stream("ad_spend", trigger_config.files_per_trigger),
        ledger.settings,
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        add_to_attribution(
            ledger.fact_of(batch_df),
            ledger,
            warehouse.table(LIVE_ATTRIBUTION),
            batch_label,
        )

    return start_merge_stream(
        activity_stream.drop("source", "kind"),
        merge_batch,
        warehouse,
        "attribution",
        trigger_config,
    )


def _is_within_allowed_lateness(max_days: int) -> Column:
    """Return a predicate matching rows with a non-null date that were loaded at most `max_days` after it."""
    return datediff(utc_day("loaded_at"), "date") <= max_days
