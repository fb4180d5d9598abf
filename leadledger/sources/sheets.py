"""Parse sheet tabs uploaded as CSV text, resolving columns by header name.

Column order varies between files, so Spark's CSV reader, which binds columns by position, cannot
be used. Files are split into lines and cells inside the query instead.

Large traffic and ads tabs are processed in chunks: rows that share a `file_id`, each with the
header and a subset of the lines. Summaries are entered manually and their line order matters, so
they are never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from leadledger.functions.dates import parse_iso_date
from leadledger.functions.documents import csv_cells, split_csv_lines, unquoted
from leadledger.functions.numbers import (
    integer_or_zero,
    number_or_zero,
    or_zero,
    parse_number,
)
from leadledger.functions.text import or_empty, trimmed
from leadledger.operators.joins import filter_to_tenants, skew_join
from leadledger.operators.outcomes import parse_summary
from leadledger.session import get_task_slots
from leadledger.sources import schemas

SUMMARY_TAB = "summary"
ADS_TAB = "ads"
SECONDARY_TAB = "traffic_secondary"
TRAFFIC_TABS = ("traffic_main", SECONDARY_TAB)
DAILY_TABS = (*TRAFFIC_TABS, ADS_TAB)
TAB_COLUMNS = {
    **dict.fromkeys(TRAFFIC_TABS, schemas.TRAFFIC_COLUMNS),
    ADS_TAB: schemas.AD_COLUMNS,
    SUMMARY_TAB: schemas.SUMMARY_COLUMNS,
}

PART_LINES = 20_000

# Enough precision for any number that a cell can hold.
SHEET_MONEY_TYPE = "decimal(21,6)"


def parse_sheet_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with its `header` names and non-empty data `lines`."""
    lines = col("all_lines")
    header = coalesce(transform(csv_cells(get(lines, 0)), unquoted), array())
    return (
        files.withColumn("all_lines", split_csv_lines("content"))
        .withColumns({"header": header, "lines": F.slice(lines, 2, size(lines))})
        .drop("content", "all_lines")
    )


def latest_files(files: DataFrame, tabs: Sequence[str] | None = None) -> DataFrame:
    """Return all chunks of the latest upload per tenant and tab, optionally limited to `tabs`."""
    files = files if tabs is None else files.where(col("tab").isin(*tabs))
    latest = F.max(struct("uploaded_at", "file_id")).alias("last")
    latest_uploads = (
        files.groupBy("tenant_id", "tab")
        .agg(latest)
        .select("tenant_id", "tab", "last.*")
    )
    return skew_join(files, latest_uploads, latest_uploads.columns, "left_semi")


def missing_columns(required: Sequence[str]) -> Column:
    """Return the required columns missing from a sheet's header, sorted by name."""
    return array_except(lit(sorted(required)).cast("array<string>"), "header")


def has_columns(required: Sequence[str]) -> Column:
    """Return whether a sheet's header contains all the required columns."""
    return size(missing_columns(required)) == 0


def explode_sheet_rows(sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode data lines into rows of raw strings, skipping sheets that lack any of `columns`.

    `line_no` is 1-based. Short lines are padded with empty strings. If a header name is duplicated,
    its first occurrence is used.
    """
    positions = {
        f"{name}_at": array_position("header", name).cast("int") - 1 for name in columns
    }
    lines = transform(when(has_columns(columns), col("lines")), csv_cells)
    rows = sheets.withColumns(positions).select(
        "file_id",
        "tenant_id",
        "tab",
        *positions,
        posexplode(lines).alias("index", "cells"),
    )
    return rows.select(
        "file_id",
        "tenant_id",
        "tab",
        (col("index") + 1).alias("line_no"),
        *[
            or_empty(unquoted(get("cells", f"{name}_at"))).alias(name)
            for name in columns
        ],
    )


def parse_summary_rows(sheets: DataFrame) -> DataFrame:
    """Parse well-formed summary sheets into typed rows. Invalid numbers become null."""
    return parse_summary(explode_sheet_rows(sheets, schemas.SUMMARY_COLUMNS)).drop(
        "tab"
    )


def parse_monthly_outcomes(sheets: DataFrame) -> DataFrame:
    """Convert well-formed summary sheets to rows with the monthly_outcomes schema."""
    raw_df = explode_sheet_rows(sheets, schemas.SUMMARY_COLUMNS)
    return raw_df.select(
        col("line_no").alias("row_id"), "tenant_id", *schemas.SUMMARY_COLUMNS
    )


def check_required_columns(files: DataFrame) -> DataFrame:
    """Check each file for the columns that its source requires. Unknown tabs require none."""
    tab = col("tab")
    missing = (
        when(
            tab.startswith("traffic"),
            missing_columns(schemas.REQUIRED_COLUMNS["web_traffic"]),
        )
        .when(tab == ADS_TAB, missing_columns(schemas.AD_COLUMNS))
        .when(tab == SUMMARY_TAB, missing_columns(schemas.SUMMARY_COLUMNS))
        .otherwise(array())
    )
    return (
        parse_sheet_files(files)
        .select("file_id", "tenant_id", "tab", missing.alias("missing_columns"))
        .distinct()
        .withColumn("passed", size("missing_columns") == 0)
    )


def validate_staged_tabs(files: DataFrame) -> DataFrame:
    """Parse and validate the four tabs of each tenant that stages traffic or ads as sheets.

    `status` is the first that applies of 'missing_tab', 'empty', 'missing_columns' and 'ok'.
    Each tab has one row per chunk, and the chunks are repartitioned across tasks.
    """
    expected_tabs = (
        files.where(col("tab").isin(*DAILY_TABS))
        .select("tenant_id")
        .distinct()
        .withColumn("tab", explode(lit(list(TAB_COLUMNS))))
    )
    status = when(col("file_id").isNull(), "missing_tab").when(
        size("lines") == 0, "empty"
    )
    for tab, columns in TAB_COLUMNS.items():
        status = status.when((col("tab") == tab) & has_columns(columns), "ok")
    sheets = _split_into_chunks(
        parse_sheet_files(
            filter_to_tenants(latest_files(files, list(TAB_COLUMNS)), expected_tabs)
        )
    )
    missing_tabs = expected_tabs.join(
        files.select(*expected_tabs.columns).distinct(), expected_tabs.columns, "anti"
    )
    return sheets.unionByName(missing_tabs, allowMissingColumns=True).withColumn(
        "status", status.otherwise("missing_columns")
    )


def missing_tab_columns() -> Column:
    """Return the columns missing from a staged tab's header, sorted by name."""
    by_tab = TAB_COLUMNS.items()
    return coalesce(
        *[when(col("tab") == tab, missing_columns(cols)) for tab, cols in by_tab]
    )


def parse_traffic_tabs(tabs: DataFrame) -> DataFrame:
    """Parse both traffic tabs into typed rows. Invalid dates become null and invalid numbers 0."""
    raw_df = explode_sheet_rows(
        tabs.where(col("tab").isin(*TRAFFIC_TABS)), schemas.TRAFFIC_COLUMNS
    )
    return _cast_daily_rows(raw_df, integers=("sessions", "users", "event_count"))


def parse_ads_tabs(tabs: DataFrame) -> DataFrame:
    """Parse the ads tabs into typed rows. Invalid dates become null and invalid numbers 0."""
    raw_df = explode_sheet_rows(tabs.where(col("tab") == ADS_TAB), schemas.AD_COLUMNS)
    typed_df = _cast_daily_rows(raw_df, integers=("clicks", "impressions"))
    # Cast the raw string directly to decimal, since a double would lose precision on large amounts.
    exact_cost = when(
        parse_number("cost").isNotNull(), trimmed("cost").try_cast(SHEET_MONEY_TYPE)
    )
    return typed_df.withColumn(
        "cost", coalesce(exact_cost, number_or_zero("cost").cast(SHEET_MONEY_TYPE))
    )


def parse_summary_tabs(tabs: DataFrame) -> DataFrame:
    """Parse the summary tabs into typed rows. Invalid numbers become 0."""
    typed_df = parse_summary_rows(tabs.where(col("tab") == SUMMARY_TAB))
    numeric_columns = {
        name: or_zero(name) for name in ("year", "month", *schemas.SUMMARY_MEASURES)
    }
    return typed_df.withColumns({"tab": lit(SUMMARY_TAB), **numeric_columns})


def _split_into_chunks(sheets: DataFrame) -> DataFrame:
    line_count = greatest(size("lines"), lit(1))
    chunk_size = when(col("tab").isin(*DAILY_TABS), PART_LINES).otherwise(line_count)
    chunks = transform(
        sequence(lit(1), line_count, chunk_size),
        lambda start: F.slice("lines", start, chunk_size),
    )
    chunked_df = sheets.withColumn("lines", explode(chunks))
    return chunked_df.repartition(get_task_slots(sheets.sparkSession))


def _cast_daily_rows(raw_df: DataFrame, integers: Sequence[str]) -> DataFrame:
    return raw_df.drop("line_no").withColumns(
        {
            "date": parse_iso_date(trimmed("date")),
            "conversions": number_or_zero("conversions"),
            **{name: integer_or_zero(name) for name in integers},
        }
    )
