"""Helpers for streaming queries that merge micro-batches into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from leadledger.functions.numbers import or_zero
from leadledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limit for a streaming query.

    If `interval` (e.g. "10 minutes") is unset, the query processes all available files and then
    stops. If `files_per_trigger` is unset, all available files are read in one micro-batch.
    """

    interval: str | None = None
    files_per_trigger: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start_merge_stream(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and label to `merge_batch`.

    The batch label is stable across replays. The checkpoint is stored in the warehouse alongside
    the target tables, so restarting the same stream on the same warehouse resumes from it.
    """
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: merge_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger_options)
        .start()
    )


def add_stored_totals(
    batch_df: DataFrame,
    stored_df: DataFrame,
    join_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the stored totals to a batch's totals by key, keeping the matched row in a `stored` struct column."""
    joined_df = batch_df.join(
        stored_df.select(*join_keys, struct("*").alias("stored")),
        list(join_keys),
        "left",
    )
    return joined_df.withColumns(
        {name: col(name) + or_zero(f"stored.{name}") for name in measures}
    )
