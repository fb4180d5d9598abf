"""Cross-tenant benchmarks for comparing individual tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, percentile_approx, trunc

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import month_label
from leadledger.functions.marketing import campaign_type, channel_of
from leadledger.functions.numbers import ratio
from leadledger.functions.text import is_non_empty

CPC_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_cpc_percentiles(ads: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of daily cost per click by calendar month and campaign type.

    Each task summarises its rows in a bounded-size quantile sketch, and only sketches are shuffled.
    """
    percentiles = percentile_approx(
        ratio("cost", "clicks"), list(CPC_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        ads.where(col("date").isNotNull() & (col("clicks") > 0) & (col("cost") >= 0))
        .groupBy(
            trunc("date", "month").alias("month"),
            campaign_type("campaign_name").alias("campaign_type"),
        )
        .agg(count("*").alias("row_count"), percentiles.alias("prices"))
        .withColumn("month", month_label("month"))
        .withColumns(
            {name: col("prices")[index] for index, name in enumerate(CPC_PERCENTILES)}
        )
        .drop("prices")
    )


def find_frequent_sources(
    traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_share: float = 0.005
) -> DataFrame:
    """Return the sources that account for at least `min_share` of their channel's sessions.

    Partial aggregation collapses hot keys before the shuffle and the long tail is evenly
    distributed, so exact sums cost little more than a sketch would.
    """
    sources = (
        traffic.where((col("sessions") > 0) & is_non_empty("source"))
        .groupBy(channel_of("channel_group", settings).alias("channel"), "source")
        .agg(F.sum("sessions").alias("sessions"))
    )
    # Safe to broadcast: there is one row per configured channel, regardless of data volume.
    channel_totals = broadcast(
        sources.groupBy("channel").agg(F.sum("sessions").alias("channel_sessions"))
    )
    min_sessions = col("channel_sessions") * lit(min_share).cast("decimal(16,8)")
    return sources.join(channel_totals, "channel").where(
        col("sessions") >= min_sessions
    )
