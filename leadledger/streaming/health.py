"""Stream the control log to monitor producer health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, regexp_replace, struct, when
from pyspark.sql.streaming import StreamingQuery

from leadledger.config import PRODUCERS
from leadledger.functions.numbers import or_zero
from leadledger.functions.text import or_empty, trimmed
from leadledger.ledger import Ledger
from leadledger.operators.control import SUCCESS, status_field
from leadledger.operators.joins import skew_join
from leadledger.storage.scratch import cached
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import Warehouse
from leadledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_merge_stream

_PRODUCER_KEY = ("tenant_id", "producer")
_LOG_POSITION_TYPE = "struct<written_at timestamp, entry_id bigint>"

PRODUCER_STATUS = TableSpec(
    "live/producer_status",
    f"""tenant_id bigint, producer string, last_status string, last_entry {_LOG_POSITION_TYPE},
    successes bigint, last_success {_LOG_POSITION_TYPE}, failures bigint, failures_since_success bigint""",
    key=_PRODUCER_KEY,
)
OPEN_FAILURES = TableSpec(
    "live/open_failures",
    f"tenant_id bigint, producer string, entry {_LOG_POSITION_TYPE}",
    key=_PRODUCER_KEY,
)


def follow_producers(
    ledger: Ledger, warehouse: Warehouse, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains each producer's latest status and success and failure counts.

    A late-arriving success can fall between two failures, so failures since the last success are
    stored individually. Earlier failures can never be counted as open again and are dropped.
    """
    status_table = warehouse.table(PRODUCER_STATUS)
    failures_table = warehouse.table(OPEN_FAILURES)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        batch_keys = batch_df.select(*_PRODUCER_KEY).distinct()
        existing = (
            status_table.read()
            .join(batch_keys, list(_PRODUCER_KEY), "left_semi")
            .select(*batch_df.columns)
        )
        with cached(
            _aggregate_producer_totals(batch_df.unionByName(existing))
        ) as totals:
            new_failures = batch_df.where(col("failures") > 0)
            new_failures = new_failures.select(
                *_PRODUCER_KEY, col("last_entry").alias("entry")
            )
            open_failures = skew_join(
                failures_table.read().unionByName(new_failures), totals, _PRODUCER_KEY
            ).where(isnull("last_success") | (col("entry") > col("last_success")))
            # Write the totals last: until they are committed, a replay recomputes the same values.
            failures_table.upsert(open_failures, replacing=totals, label=label)
            updates = totals.join(
                failures_table.read().groupBy(*_PRODUCER_KEY).count(),
                list(_PRODUCER_KEY),
                "left",
            )
            updates = updates.withColumn("failures_since_success", or_zero("count"))
            status_table.upsert(updates, label=label)

    control_log = ledger.tables.stream("control_log", trigger.files_per_trigger)
    return start_merge_stream(
        _status_entries_to_totals(control_log),
        merge_batch,
        warehouse,
        "producer_health",
        trigger,
    )


def producer_health(warehouse: Warehouse) -> DataFrame:
    """Return one row per tenant and producer that has reported a status."""
    return (
        warehouse.table(PRODUCER_STATUS)
        .read()
        .select(
            *_PRODUCER_KEY,
            "last_status",
            "successes",
            col("last_success.written_at").alias("last_success_at"),
            "failures",
            "failures_since_success",
        )
    )


def _status_entries_to_totals(control_log: DataFrame) -> DataFrame:
    """Convert each status entry into a partial aggregate of its producer's totals."""
    status = trimmed(or_empty("value"))
    position = struct("written_at", "entry_id")
    failed = status.startswith("error") | status.startswith("skipped")
    return control_log.where(col("field").isin(*map(status_field, PRODUCERS))).select(
        "tenant_id",
        regexp_replace("field", "_status$", "").alias("producer"),
        status.alias("last_status"),
        position.alias("last_entry"),
        (status == SUCCESS).cast("bigint").alias("successes"),
        when(status == SUCCESS, position).alias("last_success"),
        failed.cast("bigint").alias("failures"),
    )


def _aggregate_producer_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_PRODUCER_KEY).agg(
        max_by("last_status", "last_entry").alias("last_status"),
        F.max("last_entry").alias("last_entry"),
        F.sum("successes").alias("successes"),
        F.max("last_success").alias("last_success"),
        F.sum("failures").alias("failures"),
    )
