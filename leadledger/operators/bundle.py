"""Build and flatten the KPI bundle, the nested document that backs a tenant's dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    inline,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    substring_index,
    transform,
    when,
)

from leadledger.config import ALL, Cadence
from leadledger.functions.columns import as_column
from leadledger.operators import trends
from leadledger.operators.kpis import KPI_METRICS, KPI_METRICS_SCHEMA, LEVELS
from leadledger.operators.outcomes import reported_patients

KEY_SEPARATOR = "|"
BREAKDOWNS = {
    f"by_{level}": level for level, dimensions in LEVELS.items() if dimensions
}
FLAT_TRENDS = ("online_nps_by_month", "roi_by_month", "spend_by_week", "leads_by_week")
NESTED_TRENDS = ("nps_by_market_month", "nps_by_channel_month")

BUNDLE_SCHEMA = f"""
    meta struct<
        tenant_id bigint, reporting_period string, cadence string, revenue_per_new_patient double
    >,
    overview struct<{KPI_METRICS_SCHEMA}>,
    by_market map<string, struct<{KPI_METRICS_SCHEMA}>>,
    by_channel map<string, struct<{KPI_METRICS_SCHEMA}>>,
    by_market_channel map<string, struct<{KPI_METRICS_SCHEMA}>>,
    self_referral_composition map<string, double>,
    trends struct<
        months array<string>,
        weeks array<string>,
        online_nps_by_month map<string, double>,
        roi_by_month map<string, double>,
        spend_by_week map<string, double>,
        leads_by_week map<string, bigint>,
        nps_by_market_month map<string, map<string, double>>,
        nps_by_channel_month map<string, map<string, double>>
    >
"""


def build_bundles(
    kpis: DataFrame,
    attributed: DataFrame,
    outcomes: DataFrame,
    tenants: DataFrame,
    cadence: Cadence = Cadence.WEEKLY,
) -> DataFrame:
    """Build one row per tenant that has KPIs, with the document's seven top-level keys as columns.

    Only aggregated metrics are nested, so bundle size scales with markets and periods, not traffic.
    """
    metrics = F.struct(*KPI_METRICS)
    kpi_sections = kpis.groupBy("tenant_id").agg(
        F.max("reporting_month").alias("reporting_period"),
        F.max(when(col("level") == "overview", metrics)).alias("overview"),
        *[
            _collect_sorted_map(
                when(col("level") == level, concat_ws(KEY_SEPARATOR, *LEVELS[level])),
                metrics,
            ).alias(section)
            for section, level in BREAKDOWNS.items()
        ],
    )
    monthly = trends.compute_monthly_roi(attributed, outcomes, tenants).groupBy(
        "tenant_id"
    )
    weekly = trends.sum_spend_and_leads(attributed).groupBy("tenant_id")
    section_dfs = [
        tenants.select("tenant_id", "revenue_per_patient"),
        monthly.agg(
            _collect_sorted_map("month", "online_new_patients").alias(
                "online_nps_by_month"
            ),
            _collect_sorted_map("month", "roi").alias("roi_by_month"),
        ),
        weekly.agg(
            _collect_sorted_map("period", "media_spend").alias("spend_by_week"),
            _collect_sorted_map("period", "leads").alias("leads_by_week"),
        ),
        _patients_by_month(reported_patients(outcomes), "market"),
        _patients_by_month(trends.sum_patients_by_channel(attributed), "channel"),
    ]
    joined = reduce(
        lambda acc, df: acc.join(df, "tenant_id", "left"), section_dfs, kpi_sections
    )
    return joined.select(
        F.struct(
            "tenant_id",
            "reporting_period",
            lit(cadence.value).alias("cadence"),
            col("revenue_per_patient").cast("double").alias("revenue_per_new_patient"),
        ).alias("meta"),
        "overview",
        *BREAKDOWNS,
        create_map().cast("map<string, double>").alias("self_referral_composition"),
        F.struct(
            map_keys("roi_by_month").alias("months"),
            map_keys("spend_by_week").alias("weeks"),
            *FLAT_TRENDS,
            *[coalesce(name, create_map()).alias(name) for name in NESTED_TRENDS],
        ).alias("trends"),
    )


def flatten_bundle_kpis(bundles: DataFrame) -> DataFrame:
    """Flatten the KPI sections of each bundle to one row per tenant, market and channel."""

    def kpi_row(market: Column, channel: Column, metrics: Column) -> Column:
        return F.struct(
            market.alias("market"), channel.alias("channel"), metrics.alias("figures")
        )

    def market_channel_row(entry: Column) -> Column:
        # Split on the last separator: market names may contain it, but channel names do not.
        channel = substring_index(entry["key"], KEY_SEPARATOR, -1)
        market = F.left(entry["key"], length(entry["key"]) - length(channel) - 1)
        return kpi_row(market, channel, entry["value"])

    all_label = lit(ALL)
    kpi_rows = concat(
        array(kpi_row(all_label, all_label, col("overview"))),
        transform(
            map_entries("by_market"), lambda e: kpi_row(e["key"], all_label, e["value"])
        ),
        transform(
            map_entries("by_channel"),
            lambda e: kpi_row(all_label, e["key"], e["value"]),
        ),
        transform(map_entries("by_market_channel"), market_channel_row),
    )
    exploded = bundles.select("meta.tenant_id", inline(kpi_rows))
    return exploded.select("tenant_id", "market", "channel", "figures.*")


def flatten_bundle_metrics(bundles: DataFrame) -> DataFrame:
    """Flatten bundles to one row per metric, with `section`, `entry`, `item` and `value` columns."""

    def build_entry(section: str, name: Column, items: Column) -> Column:
        return F.struct(
            lit(section).alias("section"),
            name.alias("entry"),
            items.cast("map<string, double>").alias("items"),
        )

    def to_map(struct: Column, field_names: tuple[str, ...]) -> Column:
        values = array(*[struct[name].cast("double") for name in field_names])
        return map_from_arrays(lit(list(field_names)), values)

    def breakdown_entries(section: str) -> Column:
        return transform(
            map_entries(section),
            lambda e: build_entry(section, e["key"], to_map(e["value"], KPI_METRICS)),
        )

    def nested_trend_entries(name: str) -> Column:
        prefix = lit(name + KEY_SEPARATOR)
        return transform(
            map_entries(f"trends.{name}"),
            lambda e: build_entry("trends", concat(prefix, e["key"]), e["value"]),
        )

    flat_entries = array(
        build_entry("meta", lit(""), to_map(col("meta"), ("revenue_per_new_patient",))),
        build_entry("overview", lit(""), to_map(col("overview"), KPI_METRICS)),
        *[
            build_entry("trends", lit(name), col(f"trends.{name}"))
            for name in FLAT_TRENDS
        ],
    )
    entries = concat(
        flat_entries,
        *map(breakdown_entries, BREAKDOWNS),
        *map(nested_trend_entries, NESTED_TRENDS),
    )
    return bundles.select("meta.tenant_id", inline(entries)).select(
        "tenant_id", "section", "entry", explode("items").alias("item", "value")
    )


def _collect_sorted_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate a group into a map sorted by key, skipping rows with a null key."""
    key = as_column(key)
    entry = when(
        key.isNotNull(), F.struct(key.alias("key"), as_column(value).alias("value"))
    )

    def compare_keys(left: Column, right: Column) -> Column:
        return (left["key"] > right["key"]).cast("int") - (
            left["key"] < right["key"]
        ).cast("int")

    return map_from_entries(array_sort(collect_list(entry), compare_keys))


def _patients_by_month(patients: DataFrame, dimension: str) -> DataFrame:
    return (
        patients.groupBy("tenant_id", dimension)
        .agg(_collect_sorted_map("month", "new_patients").alias("months"))
        .groupBy("tenant_id")
        .agg(
            _collect_sorted_map(dimension, "months").alias(f"nps_by_{dimension}_month")
        )
    )
