"""Stage traffic report pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from leadledger.functions.numbers import or_zero
from leadledger.ledger import Ledger
from leadledger.operators.joins import skew_join
from leadledger.sources.extracts import get_latest_fetches, filter_to_pulls
from leadledger.sources.traffic_reports import (
    PULL,
    SERIES,
    flatten_pages,
    summarize_page_health,
)
from leadledger.storage.scratch import cached
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import Warehouse
from leadledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_merge_stream

_PAGE_SCHEMA = "page_id bigint, tenant_id bigint, property string, fetched_at timestamp"
LANDED_PAGES = TableSpec(
    "live/report_pages", f"{_PAGE_SCHEMA}, failed boolean", key=SERIES
)
LANDED_ROWS = TableSpec(
    "live/report_rows",
    f"""{_PAGE_SCHEMA}, row_no int, date date, channel_group string, city string, source string,
    medium string, event_name string, sessions bigint, users bigint, conversions double,
    event_count bigint""",
    key=SERIES,
)


def follow_reports(
    ledger: Ledger, warehouse: Warehouse, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains the pages and flattened rows of each property's latest pull.

    Pages of that pull are inserted once, a newer pull replaces it, and older pages are ignored. As
    a result, only the latest pull's page IDs are needed to deduplicate redeliveries.
    """
    pages_table = warehouse.table(LANDED_PAGES)
    rows_table = warehouse.table(LANDED_ROWS)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        existing_pages = pages_table.read()
        pulls = batch_df.select(*PULL).unionByName(existing_pages.select(*PULL))
        with cached(get_latest_fetches(pulls, SERIES)) as latest_pulls:
            unseen_pages = skew_join(
                batch_df, existing_pages.select("page_id"), ["page_id"], "left_anti"
            )
            new_pages = filter_to_pulls(unseen_pages, latest_pulls, SERIES)
            superseded = skew_join(existing_pages, latest_pulls, PULL, "left_anti")
            # Write the pages last: until they are committed, a replay still treats them as new.
            rows_table.upsert(
                flatten_pages(new_pages), replacing=superseded, label=label
            )
            pages_table.upsert(
                summarize_page_health(new_pages), replacing=superseded, label=label
            )

    page_stream = ledger.tables.stream("traffic_pages", trigger.files_per_trigger)
    return start_merge_stream(
        page_stream, merge_batch, warehouse, "report_landing", trigger
    )


def landing_status(warehouse: Warehouse) -> DataFrame:
    """Return one row per property summarizing the latest pull received so far."""
    page_counts = (
        warehouse.table(LANDED_PAGES)
        .read()
        .groupBy(*PULL)
        .agg(count("*").alias("pages"), count_if("failed").alias("failed_pages"))
    )
    row_totals = (
        warehouse.table(LANDED_ROWS)
        .read()
        .groupBy(*PULL)
        .agg(
            count("*").alias("report_rows"),
            F.sum("sessions").alias("sessions"),
            F.sum("conversions").alias("conversions"),
        )
    )
    metrics = {
        name: or_zero(name) for name in ("report_rows", "sessions", "conversions")
    }
    is_usable = col("failed_pages") == 0
    return page_counts.join(row_totals, list(PULL), "left").withColumns(
        {**metrics, "usable": is_usable}
    )
