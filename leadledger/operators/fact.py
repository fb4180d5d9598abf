"""Build the central fact table: traffic and ad spend by tenant, period, market and channel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit

from leadledger.config import DEFAULT_SETTINGS, Cadence, Settings
from leadledger.functions.dates import (
    period_labels,
    period_start,
    week_label,
    week_start,
)
from leadledger.functions.day_bitmaps import day_bit
from leadledger.functions.marketing import campaign_type
from leadledger.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    money_sum,
    ratio,
    sum_columns,
)
from leadledger.operators.classify import (
    LABEL_KEY,
    has_date_and_market,
    label_ads,
    label_traffic,
    match_market,
)
from leadledger.operators.token_index import can_match_without_shuffle
from leadledger.sources.schemas import BUCKET_SLICE

CELL_KEY = ("tenant_id", "period_start", "market", "channel")
GRAIN = ("tenant_id", "period", "period_start", "month", "market", "channel")
MEASURES = ("sessions", "leads", "spend", "clicks", "impressions")

# Columns the input quality checks need besides the row count, mapped to their aggregate functions.
QUALITY_AGGREGATES = {
    "days": bit_or,
    "negative_cost": F.sum,
    "negative_conversions": F.sum,
}


def activity(
    traffic: DataFrame,
    ads: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keeping: Sequence[str] = (),
) -> DataFrame:
    """Union labelled traffic and ad rows into one schema, zero-filling the measures each lacks.

    Summing the union gives the same result as a full outer join, in a single aggregation.
    Leads come only from traffic, because the ad platform would double-count the same people.
    `keeping` lists additional columns to retain, which must exist in both inputs.
    """
    shared_columns = [*LABEL_KEY, "date", "channel", *keeping]
    shared_columns += {BUCKET_SLICE}.intersection(traffic.columns, ads.columns)
    traffic_activity = label_traffic(traffic, settings).selectExpr(
        *(
            *shared_columns,
            "'traffic_' || property AS source",
            "'city' AS kind",
            "sessions",
            "leads",
        ),
        *(f"cast(0 AS {MONEY_TYPE}) AS spend", "0L AS clicks", "0L AS impressions"),
        "leads AS conversions",
    )
    ad_activity = label_ads(ads, settings).selectExpr(
        *(
            *shared_columns,
            "'ads' AS source",
            "'campaign' AS kind",
            "0L AS sessions",
            "0D AS leads",
        ),
        *("cost AS spend", "clicks", "impressions", "conversions"),
    )
    return traffic_activity.unionByName(ad_activity)


def split_by_source(df: DataFrame) -> list[DataFrame]:
    """Split activity into traffic and ad DataFrames, each of which scans only its own table."""
    return [df.where(f"kind = '{kind}'") for kind in ("city", "campaign")]


@cache
def measure_sums() -> tuple[Column, ...]:
    """Return a sum expression for each fact measure, aliased to the measure's name."""
    return tuple(
        (money_sum if name == "spend" else F.sum)(name).alias(name) for name in MEASURES
    )


def with_period(df: DataFrame, cadence: Cadence = Cadence.WEEKLY) -> DataFrame:
    """Add `period_start` to activity rows."""
    return df.withColumn("period_start", period_start("date", cadence))


def with_quality_columns(df: DataFrame, cadence: Cadence) -> DataFrame:
    """Add `period_start` and the `QUALITY_AGGREGATES` columns, which later aggregations preserve."""
    return with_period(df, cadence).withColumns(
        {
            "days": day_bit("date", "period_start"),
            "negative_cost": (col("spend") < 0).cast("int"),
            "negative_conversions": (col("conversions") < 0).cast("int"),
        }
    )


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `row_count`, measures and any quality columns of raw or pre-aggregated activity."""
    columns = df.columns
    row_count = F.sum("row_count") if "row_count" in columns else count("*")
    quality_aggs = [
        agg(name).alias(name)
        for name, agg in QUALITY_AGGREGATES.items()
        if name in columns
    ]
    return df.groupBy(*keys).agg(
        row_count.alias("row_count"), *measure_sums(), *quality_aggs
    )


def label_sums(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate activity by label, channel and `extra_keys`. Staged input needs no shuffle."""
    if BUCKET_SLICE not in df.columns:
        return sum_by(df, *LABEL_KEY, "channel", *extra_keys)
    return sum_each_source(df, *label_key(df), *extra_keys)


def label_key(df: DataFrame) -> list[str]:
    """Return the grouping key for label aggregations, including the bucket slice of staged input."""
    return [*LABEL_KEY, *{BUCKET_SLICE}.intersection(df.columns), "channel"]


def sum_each_source(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate traffic and ads separately, then union the results.

    This preserves each source's bucketing, which a union discards. It also defers zero-filling
    the ad measures on the many traffic aggregates until after their shuffle.
    """
    traffic, ads = (sum_by(source_df, *keys) for source_df in split_by_source(df))
    count_cols = [
        name
        for name in ("clicks", "impressions", "negative_cost")
        if name in df.columns
    ]
    zeros = {"spend": lit(0).cast(MONEY_TOTAL_TYPE)} | dict.fromkeys(
        count_cols, lit(0).cast("bigint")
    )
    return traffic.withColumns(zeros).unionByName(ads)


def union_unaggregated_traffic(ad_sums: DataFrame, traffic: DataFrame) -> DataFrame:
    """Union aggregated ads with raw traffic, treating each traffic row as a one-row aggregate.

    `kind` is reset to a literal on each side, so filtering on it prunes the other side's scan.
    """
    zeros = dict.fromkeys(("spend", "clicks", "impressions", "negative_cost"), lit(0))
    traffic_sums = traffic.withColumns(
        {"kind": lit("city"), "row_count": lit(1), **zeros}
    )
    return traffic_sums.unionByName(ad_sums.withColumn("kind", lit("campaign")))


def sum_by_label_and_period(
    df: DataFrame, cadence: Cadence = Cadence.WEEKLY
) -> DataFrame:
    """Aggregate activity by label, channel and period."""
    return label_sums(with_period(df, cadence), "period_start")


def sum_by_market(
    df: DataFrame, rules: DataFrame, settings: Settings, *extra_keys: str
) -> DataFrame:
    """Aggregate activity by tenant, market, channel and `extra_keys` without shuffling raw rows.

    Short rule lists that can be broadcast are matched directly against the rows. Otherwise the
    rows are pre-aggregated by label, as they also are when bucketing makes that shuffle-free.
    """
    if BUCKET_SLICE in df.columns or not can_match_without_shuffle(rules):
        df = label_sums(df, *extra_keys)
    return sum_by(
        match_market(df, rules, settings), "tenant_id", *extra_keys, "market", "channel"
    )


def sum_by_cell(classified: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up market-matched aggregates by `CELL_KEY`, including undated and unclassified rows."""
    return sum_by(classified, *CELL_KEY, *extra_keys)


def build_fact(cells: DataFrame, cadence: Cadence = Cadence.WEEKLY) -> DataFrame:
    """Build the fact table from the cells that have a date and a market, adding period labels."""
    valid_cells = cells.where(has_date_and_market("period_start"))
    return valid_cells.withColumns(period_labels("period_start", cadence)).select(
        *GRAIN, *MEASURES
    )


def daily_performance(
    df: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate activity into daily fact measures, with cost per click and cost per lead."""
    return (
        sum_by_market(df, rules, settings, "date")
        .where(has_date_and_market())
        .drop("row_count")
        .withColumns(
            {"cpc": ratio("spend", "clicks"), "cost_per_lead": ratio("spend", "leads")}
        )
    )


def campaign_weeks(
    ads: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate ads by campaign and week, including undated and unclassified rows.

    Here `leads` holds the ad platform's conversions, the only lead count available per campaign.
    """
    weekly_totals = (
        label_ads(ads, settings)
        .groupBy(*LABEL_KEY, week_start("date").alias("period_start"))
        .agg(
            money_sum("cost").alias("spend"),
            *sum_columns("clicks", "impressions"),
            F.sum("conversions").alias("leads"),
        )
    )
    return (
        match_market(weekly_totals, rules, settings)
        .withColumns(
            {"campaign_type": campaign_type("label"), **period_labels("period_start")}
        )
        .withColumnRenamed("label", "campaign_name")
        .drop("secondary")
    )


def lead_event_traffic(
    report_rows: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate weekly sessions and leads for report rows whose event is the lead event."""
    weekly_totals = (
        label_traffic(
            report_rows.where(col("event_name") == settings.lead_event), settings
        )
        .groupBy(*LABEL_KEY, "channel", week_start("date").alias("period_start"))
        .agg(count("*").alias("report_rows"), *sum_columns("sessions", "leads"))
    )
    return (
        match_market(weekly_totals, rules, settings)
        .where(has_date_and_market("period_start"))
        .groupBy(
            "tenant_id", week_label("period_start").alias("period"), "market", "channel"
        )
        .agg(*sum_columns("report_rows", "sessions", "leads"))
    )
