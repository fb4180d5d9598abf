"""Exact quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, log1p, signum, when

from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import materialize

# Each log-scale band spans about 0.4% of a value's magnitude, which bounds the band count for doubles.
_BANDS_PER_LOG_UNIT = 256
_SLOTS_PER_BAND = 1 << 16


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's finite, non-null values.

    Spark's `percentile` collects a group's values in one task's memory. Instead, a first histogram
    finds the bins (bands) that contain the target ranks, and a second finds the finer bins (slots)
    within them. Only the distinct values in those slots are sorted, so even a group whose values
    are concentrated in one band is split.
    """
    band_key = [*keys, "band"]
    slot_key = [*keys, "slot"]
    log_scaled = signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    band = floor(log_scaled).alias("band")
    slot = floor(log_scaled * _SLOTS_PER_BAND).alias("slot")
    binned = df.where(isnotnull(value_col)).select(*keys, band, slot, value_col)

    def fractional_rank(quantile: float) -> Column:
        return (col("size") - 1) * quantile

    def contains_rank(rank: Column) -> Column:
        return (col("through") - col("count") <= rank) & (rank < col("through"))

    def running_count(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*partition_by).orderBy(order_by))

    def interpolate(quantile: float) -> Column:
        low, high = (
            F.max(
                when(contains_rank(to_rank(fractional_rank(quantile))), col(value_col))
            )
            for to_rank in (floor, ceil)
        )
        return low + (high - low) * (fractional_rank(quantile) % 1)

    def select_target_bins(histogram: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the bins that contain a target rank, with the number of values `below` each."""
        ranks = [
            to_rank(fractional_rank(q))
            for q in quantiles.values()
            for to_rank in (floor, ceil)
        ]
        below = (col("through") - col("count")).alias("below")
        return histogram.where(reduce(or_, map(contains_rank, ranks))).select(
            *key, "size", below
        )

    def build_histogram(
        bin_col: str, values: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        counts = values.groupBy(*key, "size", "below", bin_col).count()
        return counts.withColumn("through", col("below") + running_count(key, bin_col))

    band_histogram = (
        binned.groupBy(*band_key)
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("through", running_count(keys, "band"))
    )
    band_values = materialize(
        skew_join(binned, select_target_bins(band_histogram, band_key), band_key)
    )
    target_slots = select_target_bins(
        build_histogram("slot", band_values, band_key), slot_key
    )
    slot_values = skew_join(
        band_values.select(*slot_key, value_col), target_slots, slot_key
    )
    return (
        build_histogram(value_col, slot_values, slot_key)
        .groupBy(*keys, "size")
        .agg(
            *[interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
        )
        .drop("size")
    )
