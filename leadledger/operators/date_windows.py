"""Compute and apply the per-tenant date windows that a run processes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    date_sub,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from leadledger.config import DEFAULT_SETTINGS, Cadence, Settings
from leadledger.functions.dates import week_start
from leadledger.functions.numbers import money_sum, or_zero
from leadledger.operators.joins import skew_join

WEEKLY = Cadence.WEEKLY.value
MONTHLY = Cadence.MONTHLY.value
LOOKBACK = "lookback"


def window_bounds(
    kind: str, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Column, date]:
    """Return a window's inclusive start and end dates.

    Weekly and monthly windows cover the tenant's last `trend_window` completed periods. The monthly
    one assumes 31-day months, so it starts a month or two early unless `exact_month_window` is set.
    """
    num_periods = col("trend_window")
    if kind == WEEKLY:
        monday = as_of - timedelta(days=as_of.weekday())
        return date_sub(lit(monday), num_periods * 7), monday - timedelta(days=1)
    if kind == MONTHLY:
        end = as_of.replace(day=1) - timedelta(days=1)
        last_month_start = lit(end.replace(day=1))
        if settings.exact_month_window:
            return add_months(last_month_start, 1 - num_periods), end
        return trunc(date_sub(last_month_start, num_periods * 31), "month"), end
    if kind == LOOKBACK:
        return lit(as_of - timedelta(days=settings.lookback_days)), as_of
    raise ValueError(f"unknown window kind: {kind!r}")


def build_tenant_windows(
    tenants: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
    kinds: Sequence[str] = (WEEKLY, MONTHLY, LOOKBACK),
) -> DataFrame:
    """Build one row per tenant and `window_kind`, with inclusive `window_start` and `window_end`."""

    def build_window(kind: str) -> Column:
        start, end = window_bounds(kind, as_of, settings)
        return struct(
            lit(kind).alias("window_kind"),
            start.alias("window_start"),
            lit(end).alias("window_end"),
        )

    return tenants.select("tenant_id", inline(array(*map(build_window, kinds))))


def filter_to_window(
    df: DataFrame,
    tenants: DataFrame,
    kind: str,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
    day: str = "date",
) -> DataFrame:
    """Keep rows whose `day` column is within their tenant's window, dropping unknown tenants."""
    start, end = window_bounds(kind, as_of, settings)
    window_starts = tenants.select("tenant_id", start.alias("window_start"))
    joined = skew_join(df.where(col(day) <= end), window_starts, ["tenant_id"])
    return joined.where(col(day) >= col("window_start")).drop("window_start")


def in_any_window(
    tenants: DataFrame, kind: str, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Check that `date` is in the widest tenant window, using literals for predicate pushdown."""
    start, end = window_bounds(kind, as_of, settings)
    return col("date").between(tenants.agg(F.min(start)).first()[0], end)


def build_week_spine(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per overlapping week, with its Monday as `period_start`."""
    week_starts = sequence(
        week_start("window_start"), "window_end", expr("interval 7 days")
    )
    is_valid_range = col("window_start") <= col("window_end")
    return windows.withColumn(
        "period_start", explode(when(is_valid_range, week_starts))
    )


def compute_window_totals(
    windows: DataFrame, traffic: DataFrame, ads: DataFrame
) -> DataFrame:
    """Compute row counts, sessions and cost per window, including unclassified rows."""
    count_cols = ("traffic_rows", "sessions", "ad_rows")
    agg_exprs = [
        *[or_zero(F.sum(name)).alias(name) for name in count_cols],
        money_sum("cost").alias("cost"),
    ]
    daily_traffic = traffic.groupBy("tenant_id", "date").agg(
        count("*").alias("traffic_rows"), F.sum("sessions").alias("sessions")
    )
    daily_ads = ads.groupBy("tenant_id", "date").agg(
        count("*").alias("ad_rows"), F.sum("cost").alias("cost")
    )
    daily_totals = daily_traffic.unionByName(daily_ads, allowMissingColumns=True)
    return (
        join_daily_rows(windows, daily_totals).groupBy(*windows.columns).agg(*agg_exprs)
    )


def join_daily_rows(windows: DataFrame, daily_df: DataFrame, *keys: str) -> DataFrame:
    """Left join each window to the daily rows in its date range, on `tenant_id` and `keys`."""
    aliases = {key: f"day_{key}" for key in ("tenant_id", *keys)}
    condition = [col(key) == col(alias) for key, alias in aliases.items()]
    condition.append(col("date").between(col("window_start"), col("window_end")))
    return windows.join(daily_df.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
