"""Least-squares regression from sufficient statistics, fitting all tenants in a single pass."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    ln,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.numbers import or_zero
from leadledger.models.matrices import dot, with_inverse
from leadledger.operators.outcomes import MARKET_MONTH_KEY

# Maps each yield regression coefficient to the channel whose lead count is its feature.
YIELD_CHANNELS = {
    "paid_yield": "paid_search",
    "organic_yield": "organic",
    "direct_yield": "direct",
}


def fit_channel_yields(
    fact: DataFrame,
    reported: DataFrame,
    penalty: float = 1.0,
    min_observations: int = 6,
) -> DataFrame:
    """Estimate each tenant's patients per lead for each online channel using ridge regression.

    Each observation is a market-month: leads by channel are the features, and reported patients
    are the target.
    """
    features = [col(channel) for channel in YIELD_CHANNELS.values()]
    indexes = range(len(features))
    observations = (
        fact.groupBy(*MARKET_MONTH_KEY)
        .agg(
            *[
                or_zero(F.sum(when(col("channel") == channel, col("leads")))).alias(
                    channel
                )
                for channel in YIELD_CHANNELS.values()
            ]
        )
        .join(reported, list(MARKET_MONTH_KEY))
    )

    # Window sums keep the observation rows, so residuals can be computed directly. Deriving them
    # from nearly equal totals would risk catastrophic cancellation.
    products = {
        f"xx_{i}_{j}": features[i] * features[j]
        for i, j in combinations_with_replacement(indexes, 2)
    } | {f"xy_{i}": features[i] * col("new_patients") for i in indexes}
    tenant_window = Window.partitionBy("tenant_id")
    with_sums = observations.withColumns(
        {name: F.sum(p).over(tenant_window) for name, p in products.items()}
    )

    def build_gram_entry(i: int, j: int) -> Column:
        return col(f"xx_{min(i, j)}_{max(i, j)}") + (penalty if i == j else 0.0)

    inverted, inverse = with_inverse(
        with_sums, [[build_gram_entry(i, j) for j in indexes] for i in indexes]
    )
    xy_sums = [col(f"xy_{i}") for i in indexes]
    residual = col("new_patients") - dot(
        [col(name) for name in YIELD_CHANNELS], features
    )
    return (
        inverted.withColumns(
            {name: dot(row, xy_sums) for name, row in zip(YIELD_CHANNELS, inverse)}
        )
        .groupBy("tenant_id")
        .agg(
            count("*").alias("observations"),
            *[F.max(name).alias(name) for name in YIELD_CHANNELS],
            sqrt(avg(residual**2)).alias("rmse"),
        )
        .where(col("observations") >= min_observations)
    )


def fit_spend_response(
    fact: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_weeks: int = 8
) -> DataFrame:
    """Fit a power curve of weekly paid leads against spend per market using log-log regression.

    An elasticity near 1 means that leads still grow in proportion to spend.
    """
    spend = col("spend").cast("double")
    paid_weeks = fact.where(
        (col("channel") == settings.paid_channel)
        & (col("spend") > 0)
        & (col("leads") > 0)
    )
    expected_leads = exp(col("intercept") + col("elasticity") * ln("mean_spend"))
    return (
        paid_weeks.groupBy("tenant_id", "market")
        .agg(
            count("*").alias("weeks"),
            regr_slope(ln("leads"), ln(spend)).alias("elasticity"),
            regr_intercept(ln("leads"), ln(spend)).alias("intercept"),
            avg(spend).alias("mean_spend"),
            (F.min("spend") < F.max("spend")).alias("varies"),
        )
        .where((col("weeks") >= min_weeks) & col("varies"))
        .withColumn("expected_leads", expected_leads)
        .drop("varies")
    )
