"""Identify the root cause of each failed check so the source data can be fixed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

from leadledger.config import ALL, ERROR
from leadledger.functions.day_bitmaps import bitmap_to_days
from leadledger.ledger import Ledger
from leadledger.operators.classify import label_ads
from leadledger.operators.joins import filter_to_tenants, skew_join
from leadledger.quality.audits import date_gaps
from leadledger.quality.ingestion import ADS, COLUMNS_PRESENT, SUMMARY, checked_source
from leadledger.quality.transform import share_groups
from leadledger.sources import sheets
from leadledger.storage.scratch import materialize

CHECK_KEY = ("tenant_id", "source", "check_name")


def find_failure_causes(ledger: Ledger, records: DataFrame) -> DataFrame:
    """Return one row per failed check and `culprit`, or '(all)' if no specific cause is found.

    Missing sheet columns are also included. `row_count` is set only for causes that trace back to
    source rows.
    """
    failed_checks = records.where("NOT passed").withColumnRenamed("name", "check_name")
    failed_checks = materialize(failed_checks.select(*CHECK_KEY, "severity"))
    matched = materialize(
        skew_join(_find_source_causes(ledger, failed_checks), failed_checks, CHECK_KEY)
    )
    unmatched = failed_checks.select(
        *CHECK_KEY, "severity", lit(ALL).alias("culprit")
    ).join(matched.select(*CHECK_KEY).distinct(), list(CHECK_KEY), "left_anti")
    cause_dfs = [
        matched,
        unmatched,
        filter_to_tenants(_find_missing_columns(ledger), ledger.tenants),
    ]
    causes = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), cause_dfs
    )
    return causes.select(*CHECK_KEY, "severity", "culprit", "row_count")


def summarize_failures(causes: DataFrame) -> DataFrame:
    """Return one row per failed check, with its causes as a sorted list in `detail`."""
    detail = array_join(sort_array(collect_list("culprit")), ", ").alias("detail")
    return causes.groupBy(*CHECK_KEY, "severity").agg(detail)


def find_missing_days(ledger: Ledger, sources: DataFrame) -> DataFrame:
    """Return each `day` missing between the first and last dates of the given tenant sources.

    The day bitmaps of each period's cells are merged first, which deduplicates the dates.
    """
    grouped = ledger.source_evidence.groupBy(
        "tenant_id", checked_source(), "period_start"
    )
    periods = skew_join(
        grouped.agg(bit_or("days").alias("days")), sources, CHECK_KEY[:2], "left_semi"
    )
    gaps = date_gaps(
        periods.withColumn("date", explode(bitmap_to_days("days", "period_start")))
    )
    return gaps.withColumn("day", explode(sequence("gap_start", "gap_end")))


def _find_source_causes(ledger: Ledger, failed_checks: DataFrame) -> DataFrame:
    """Find failure causes in the source data. May include causes for checks that did not fail."""

    def to_causes(
        df: DataFrame, source: Column | str, check: Column | str, *columns: str
    ) -> DataFrame:
        return df.select(
            "tenant_id",
            lit(source).alias("source"),
            lit(check).alias("check_name"),
            concat_ws("|", *columns).alias("culprit"),
        )

    tables, outcomes = ledger.tables, ledger.outcomes
    violations = [
        when(col(name) < 0, f"{name}_non_negative") for name in ("cost", "conversions")
    ]
    invalid_ads = label_ads(
        tables["ad_spend"].where("cost < 0 OR conversions < 0"), ledger.settings
    )
    invalid_ads = invalid_ads.withColumn(
        "broken", explode(array_compact(array(*violations)))
    )
    unknown_markets = skew_join(
        outcomes, tables["markets"], ["tenant_id", "market"], "left_anti"
    )
    negative_outcomes = outcomes.where(col("new_patients_online") < 0)
    invalid_rows = (
        to_causes(invalid_ads, ADS, col("broken"), "label")
        .union(to_causes(unknown_markets, SUMMARY, "market_in_allowlist", "market"))
        .union(
            to_causes(
                negative_outcomes,
                SUMMARY,
                "new_patients_non_negative",
                "month",
                "market",
            )
        )
    )

    missing_days = find_missing_days(
        ledger, failed_checks.where(col("check_name") == "date_continuity")
    )
    invalid_shares = share_groups(ledger.attributed, ledger.settings).where("is_uneven")
    aggregate_causes = to_causes(
        missing_days, col("source"), "date_continuity", "day"
    ).union(to_causes(invalid_shares, "fact", "shares_sum_to_one", "period", "market"))
    row_causes = invalid_rows.groupBy(*CHECK_KEY, "culprit").agg(
        count("*").alias("row_count")
    )
    return row_causes.unionByName(aggregate_causes, allowMissingColumns=True)


def _find_missing_columns(ledger: Ledger) -> DataFrame:
    return sheets.check_required_columns(
        sheets.latest_files(ledger.tables["sheet_files"])
    ).select(
        "tenant_id",
        col("tab").alias("source"),
        lit(COLUMNS_PRESENT).alias("check_name"),
        lit(ERROR).alias("severity"),
        explode("missing_columns").alias("culprit"),
    )
