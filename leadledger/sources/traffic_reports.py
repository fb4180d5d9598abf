"""Parse raw web analytics responses: pages of positional dimension and metric arrays.

A pull is the set of pages with the same tenant, property and fetch time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    get,
    isnull,
    posexplode_outer,
    transform,
    when,
)

from leadledger.functions.dates import parse_compact_date
from leadledger.functions.documents import with_json_object
from leadledger.functions.numbers import integer_or_zero, number_or_zero, or_zero
from leadledger.functions.text import or_empty

SERIES = ("tenant_id", "property")
PULL = (*SERIES, "fetched_at")

# Maps each output column to its header names in the reporting API. Other headers are ignored.
DIMENSION_HEADERS = {
    "date": ("date",),
    "channel_group": ("sessionDefaultChannelGroup",),
    "city": ("city",),
    "source": ("sessionSource",),
    "medium": ("sessionMedium",),
    "event_name": ("eventName",),
}
METRIC_HEADERS = {
    "sessions": ("sessions",),
    "users": ("totalUsers", "activeUsers"),
    "conversions": ("conversions", "keyEvents"),
    "event_count": ("eventCount",),
}

_REPORT_SCHEMA = """
    dimensionHeaders array<struct<name string>>,
    metricHeaders array<struct<name string>>,
    rows array<struct<
        dimensionValues array<struct<value string>>,
        metricValues array<struct<value string>>
    >>
"""
_REPORT_METADATA_SCHEMA = "rows array<struct<>>, rowCount bigint, metadata struct<dataLossFromOtherRow boolean>"
_MAX_DECLARED_ROWS = 10**15 - 1


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Return one typed row per report row, deduplicating pages and skipping failed ones."""
    parsers = {name: integer_or_zero for name in METRIC_HEADERS} | {
        "conversions": number_or_zero
    }
    return (
        explode_page_rows(pages)
        .where("row_no > 0")
        .select(
            "page_id",
            "row_no",
            *PULL,
            parse_compact_date("date").alias("date"),
            *[
                or_empty(name).alias(name)
                for name in DIMENSION_HEADERS
                if name != "date"
            ],
            *[parse(name).alias(name) for name, parse in parsers.items()],
        )
    )


def explode_page_rows(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and explode them into rows of raw values with a 1-based `row_no`.

    A page with no rows yields a placeholder with `row_no` 0, which includes `body` if it `failed`.
    """
    return _cells(pages.dropDuplicates(["page_id"]))


def extract_pull_dates(pages: DataFrame) -> DataFrame:
    """Return the distinct dates in each pull without shuffling response bodies."""
    return (
        _cells(pages).select(*PULL, parse_compact_date("date").alias("date")).distinct()
    )


def summarize_page_health(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its `failed`, `flagged` and `report_rows` values.

    `announced_rows` is the row count the page declares for the whole pull, if any. Pages are parsed
    before deduplication, so response bodies are never shuffled.
    """
    data_loss = col("report.metadata.dataLossFromOtherRow")
    declared_rows = col("report.rowCount")
    return (
        _with_parsed_report(pages, _REPORT_METADATA_SCHEMA)
        .select(
            "page_id",
            *PULL,
            col("report").isNull().alias("failed"),
            data_loss.eqNullSafe(True).alias("flagged"),
            or_zero(array_size("report.rows")).alias("report_rows"),
            when(declared_rows.between(0, _MAX_DECLARED_ROWS), declared_rows).alias(
                "announced_rows"
            ),
        )
        .distinct()
    )


def summarize_pull_health(pages: DataFrame) -> DataFrame:
    """Return one row per pull, counting failed pages and pages the source flagged for data loss."""
    return (
        summarize_page_health(pages)
        .groupBy(*PULL)
        .agg(
            count("*").alias("pages"),
            count_if("failed").alias("failed_pages"),
            count_if("flagged").alias("flagged_pages"),
            F.sum("report_rows").alias("report_rows"),
            bool_or("flagged").alias("data_loss"),
        )
    )


def _cells(pages: DataFrame) -> DataFrame:
    headers_by_kind = {"dimension": DIMENSION_HEADERS, "metric": METRIC_HEADERS}
    columns = [
        (kind, name, headers[name])
        for kind, headers in headers_by_kind.items()
        for name in headers
    ]
    failed = isnull("report")
    reports = _with_parsed_report(pages, _REPORT_SCHEMA).select(
        "page_id",
        *PULL,
        failed.alias("failed"),
        when(failed, col("body")).alias("body"),
        "report.rows",
        *[
            _last_header_index(f"report.{kind}Headers.name", aliases).alias(name)
            for kind, name, aliases in columns
        ],
    )
    return reports.select("*", posexplode_outer("rows").alias("index", "row")).select(
        *("page_id", *PULL, "failed", "body"),
        or_zero(col("index") + 1).alias("row_no"),
        *[
            get(f"row.{kind}Values", name)["value"].alias(name)
            for kind, name, _ in columns
        ],
    )


def _with_parsed_report(pages: DataFrame, schema: str) -> DataFrame:
    """Add a `report` column parsed from the response body, or null for a failed page."""
    return with_json_object(
        pages, "report", "if(http_status = 200, body, NULL)", schema
    )


def _last_header_index(headers_col: str, aliases: Sequence[str]) -> Column:
    """Return the index of the last header matching any of the aliases, or null if none match."""
    return array_max(
        transform(headers_col, lambda name, index: when(name.isin(*aliases), index))
    )
