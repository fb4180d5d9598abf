"""Parse the manually maintained monthly summary, the source of truth for new patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from leadledger.functions.columns import evaluate_once
from leadledger.functions.dates import month_key
from leadledger.functions.numbers import or_zero, parse_number, whole_number
from leadledger.functions.text import normalized_key
from leadledger.sources.schemas import SUMMARY_MEASURES

MARKET_MONTH_KEY = ("tenant_id", "month", "market")
PERIOD_BOUNDS = {"year": (1000, 9999), "month": (1, 12)}


def parse_summary(raw_summary: DataFrame) -> DataFrame:
    """Parse the summary's numeric columns and normalize `market`. Unparseable values become null."""
    year_month = struct(
        parse_number("year").alias("year"), parse_number("month").alias("month")
    )
    parsed_columns = {
        "year": whole_number("when.year", 0, 9999),
        "month": whole_number("when.month", 0, 9999),
        "market": normalized_key("market"),
        **{name: parse_number(name) for name in SUMMARY_MEASURES},
    }
    return (
        raw_summary.withColumn("when", evaluate_once(year_month))
        .withColumns(parsed_columns)
        .drop("when")
    )


def filter_valid_months(parsed_summary: DataFrame) -> DataFrame:
    """Keep rows with a valid year and month, combining the two into `month` as 'YYYY-MM'."""
    is_valid_year, is_valid_month = (
        col(name).between(*bounds) for name, bounds in PERIOD_BOUNDS.items()
    )
    valid_rows = parsed_summary.where(is_valid_year & is_valid_month)
    return valid_rows.withColumn("month", month_key("year", "month")).drop("year")


def clean_outcomes(raw_summary: DataFrame) -> DataFrame:
    """Return summary rows with a valid month. Unparseable measures become 0; duplicates are kept."""
    measures = [or_zero(name).alias(name) for name in SUMMARY_MEASURES]
    return filter_valid_months(parse_summary(raw_summary)).select(
        "row_id", *MARKET_MONTH_KEY, *measures
    )


def reported_patients(outcomes: DataFrame) -> DataFrame:
    """Return `new_patients` per market and month. Later rows in the sheet override earlier ones."""
    latest = max_by("new_patients_online", "row_id").alias("new_patients")
    return outcomes.groupBy("tenant_id", "market", "month").agg(latest)
