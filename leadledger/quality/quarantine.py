"""Report values that ingestion drops or coerces to null or 0, with their location and raw text.

Errors are detected with the same parsers that load the values, so the two stay consistent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from leadledger.functions.dates import parse_compact_date, parse_iso_date
from leadledger.functions.numbers import parse_number, whole_number
from leadledger.operators.outcomes import PERIOD_BOUNDS
from leadledger.sources import campaign_reports, traffic_reports
from leadledger.sources.schemas import SUMMARY_MEASURES

# Maps each source table to its record ID column.
RECORD_ID_COLUMNS = {
    "traffic_pages": "page_id",
    "campaign_batches": "batch_id",
    "monthly_outcomes": "row_id",
}


def find_page_parse_errors(pages: DataFrame) -> DataFrame:
    """Return quarantine records for failed pages and for unparseable dates and numbers."""
    errors = _response_errors(
        parse_compact_date("date"), traffic_reports.METRIC_HEADERS
    )
    return _to_quarantine_records(
        traffic_reports.explode_page_rows(pages), "traffic_pages", errors
    )


def find_batch_parse_errors(batches: DataFrame) -> DataFrame:
    """Return quarantine records for failed batches and for unparseable dates and numbers."""
    errors = _response_errors(parse_iso_date("date"), campaign_reports.METRIC_PATHS)
    return _to_quarantine_records(
        campaign_reports.batch_cells(batches), "campaign_batches", errors
    )


def find_summary_parse_errors(raw_df: DataFrame) -> DataFrame:
    """Return quarantine records for invalid years and months and for non-numeric measures."""
    period_errors = [
        _error_struct(
            name, "bad_period", whole_number(parse_number(name), *bounds).isNull()
        )
        for name, bounds in PERIOD_BOUNDS.items()
    ]
    errors = [*period_errors, *map(_bad_number_error, SUMMARY_MEASURES)]
    return _to_quarantine_records(
        raw_df.withColumn("row_no", lit(0)), "monthly_outcomes", errors
    )


def _response_errors(parsed_date: Column, metrics: Iterable[str]) -> list[Column]:
    return [
        _error_struct("body", "failed_response", col("failed")),
        _error_struct("date", "bad_date", (col("row_no") > 0) & parsed_date.isNull()),
        *map(_bad_number_error, metrics),
    ]


def _bad_number_error(cell: str) -> Column:
    return _error_struct(
        cell, "bad_number", isnotnull(cell) & parse_number(cell).isNull()
    )


def _error_struct(cell: str, reason: str, condition: Column) -> Column:
    fields = [lit(cell).alias("field"), lit(reason).alias("reason")]
    fields.append(col(cell).alias("raw_value"))
    return when(condition, struct(*fields))


def _to_quarantine_records(
    raw_df: DataFrame, source: str, errors: list[Column]
) -> DataFrame:
    id_columns = (
        col(RECORD_ID_COLUMNS[source]).alias("record_id"),
        "row_no",
        "tenant_id",
    )
    errors_df = raw_df.select(
        *id_columns, array_compact(array(*errors)).alias("findings")
    )
    return errors_df.select("*", inline("findings")).select(
        lit(source).alias("source"),
        *("record_id", "row_no", "field", "tenant_id", "reason", "raw_value"),
    )
