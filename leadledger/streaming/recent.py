"""Streaming weekly fact table built from traffic and ad files that may arrive in any order.

Aggregates are keyed by label rather than market. The stream therefore needs no market rules, and a
change to a tenant's rules applies to its full history the next time the fact table is read.

Running totals are held in Spark's state store. There is no watermark, so late rows are never
dropped, and each trigger reads and writes only the keys present in its micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from leadledger.functions.dates import week_start
from leadledger.ledger import Ledger
from leadledger.operators.classify import LABEL_KEY
from leadledger.operators.fact import activity, measure_sums
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import Warehouse
from leadledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_merge_stream

LABEL_WEEKS = TableSpec(
    "live/label_weeks",
    """tenant_id bigint, secondary boolean, label string, channel string, date date,
    sessions bigint, leads double, spend decimal(28,6), clicks bigint, impressions bigint""",
    key=(*LABEL_KEY, "channel", "date"),
)


def follow_weeks(
    ledger: Ledger, warehouse: Warehouse, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts traffic and spend per label, channel and week. State never expires."""
    table = warehouse.table(LABEL_WEEKS)
    activity_stream = activity(
        ledger.tables.stream("web_traffic", trigger_config.files_per_trigger),
        ledger.tables.stream("ad_spend", trigger_config.files_per_trigger),
        ledger.settings,
    )
    dated_stream = activity_stream.where(isnotnull("date")).withColumn(
        "date", week_start("date")
    )
    weekly_totals = dated_stream.groupBy(*LABEL_WEEKS.key).agg(*measure_sums())

    # A replayed batch must still be evaluated to commit its state. Upserting its totals is idempotent.
    return start_merge_stream(
        weekly_totals,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        "label_sums",
        trigger_config,
    )


def build_current_fact(ledger: Ledger, warehouse: Warehouse) -> DataFrame:
    """Build the weekly fact table from the rows streamed so far, using the tenants' current rules."""
    return ledger.fact_of(warehouse.table(LABEL_WEEKS).read())
