"""Restate history from a newer extract and detect changes between two versions of a dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, unix_micros, when

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.dates import in_lookback
from leadledger.functions.numbers import money_sum
from leadledger.operators.classify import label_ads
from leadledger.operators.joins import skew_join
from leadledger.operators.ordering import with_previous_value
from leadledger.operators.outcomes import filter_valid_months

# Absolute tolerance for comparing floating-point sums.
FLOAT_TOLERANCE = 1e-6


def diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerances: Mapping[str, float]
) -> DataFrame:
    """Return one row per differing key, with `change_kind` 'added', 'removed' or 'changed'.

    `tolerances` maps each column to compare to its absolute tolerance. Each column is returned
    as `old_<name>` and `new_<name>`. Both inputs must have one row per key.
    """

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        metric_cols = [col(name).alias(f"{prefix}_{name}") for name in tolerances]
        return df.select(*keys, *metric_cols, lit(True).alias(f"in_{prefix}"))

    def has_changed(name: str) -> Column:
        before = col(f"old_{name}")
        after = col(f"new_{name}")
        if tolerances[name]:
            return coalesce(
                F.abs(after - before) > tolerances[name], ~before.eqNullSafe(after)
            )
        return ~before.eqNullSafe(after)

    change_kind = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(reduce(or_, map(has_changed, tolerances)), "changed")
    )
    output_cols = [
        f"{prefix}_{name}" for name in tolerances for prefix in ("old", "new")
    ]
    return (
        prefix_metrics(old, "old")
        .join(prefix_metrics(new, "new"), list(keys), "full")
        .select(*keys, change_kind.alias("change_kind"), *output_cols)
        .where(col("change_kind").isNotNull())
    )


def detect_fact_drift(old: DataFrame, new: DataFrame, old_run_date: date) -> DataFrame:
    """Diff two versions of the fact table; `restated` flags weeks the old run already reported."""
    keys = ["tenant_id", "period", "period_start", "market", "channel"]
    changes = diff(
        old, new, keys, {"sessions": 0, "leads": FLOAT_TOLERANCE, "spend": 0}
    )
    return changes.select(
        "tenant_id",
        "period",
        "market",
        "channel",
        col("change_kind").alias("drift"),
        (col("period_start") < old_run_date).alias("restated"),
        "old_sessions",
        "new_sessions",
        "old_leads",
        "new_leads",
        "old_spend",
        "new_spend",
    )


def split_by_lookback(
    history: DataFrame,
    pulls: DataFrame,
    series_keys: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Split history into the rows inside a pull's lookback window and the remaining rows.

    `pulls` must have at most one row per series. Rows with a null date are outside every window.
    """
    joined = skew_join(
        history, pulls.select(*series_keys, "fetched_at"), series_keys, "left"
    )
    in_window = in_lookback("date", "fetched_at", settings.lookback_days)
    inside = joined.where(in_window)
    outside = joined.where(~in_window.eqNullSafe(True))
    return inside.drop("fetched_at"), outside.drop("fetched_at")


def diff_campaign_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the campaign-days whose totals differ between two sets of ad rows."""
    keys = ["tenant_id", "date", "campaign_name"]

    def sum_by_campaign_day(ads: DataFrame) -> DataFrame:
        return (
            label_ads(ads)
            .groupBy("tenant_id", "date", col("label").alias("campaign_name"))
            .agg(
                F.sum("clicks").alias("clicks"),
                money_sum("cost").alias("cost"),
                F.sum("conversions").alias("conversions"),
            )
        )

    tolerances = {"clicks": 0, "cost": 0, "conversions": FLOAT_TOLERANCE}
    return diff(sum_by_campaign_day(old), sum_by_campaign_day(new), keys, tolerances)


def summary_revisions(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff each summary upload against the same tenant's previous upload.

    `uploads` lists the files to compare, including empty ones, and `lines` holds their parsed
    lines. Each file is deduplicated by month and market, keeping the last line.
    """
    events = uploads.select(
        "tenant_id",
        unix_micros("uploaded_at").alias("instant"),
        col("file_id").alias("tiebreak"),
        col("file_id").alias("value"),
    )
    upload_pairs = (
        with_previous_value(events, ["tenant_id"])
        .where(col("previous").isNotNull())
        .select(col("previous").alias("earlier_id"), col("value").alias("later_id"))
    )
    file_metrics = (
        filter_valid_months(lines)
        .groupBy("file_id", "tenant_id", "month", "market")
        .agg(
            max_by("new_patients_online", "line_no").alias("patients"),
            max_by("total_leads", "line_no").alias("leads"),
        )
    )

    def get_metrics(id_col: str) -> DataFrame:
        paired = file_metrics.join(upload_pairs, col("file_id") == col(id_col))
        return paired.withColumn("file_id", col("later_id"))

    keys = ["file_id", "tenant_id", "month", "market"]
    return diff(
        get_metrics("earlier_id"),
        get_metrics("later_id"),
        keys,
        {"patients": 0, "leads": 0},
    )
