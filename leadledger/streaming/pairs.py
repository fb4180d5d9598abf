"""Join the patient intake and lead streams on click ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    sequence,
    trunc,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from leadledger.functions.dates import MICROS_PER_DAY, hours_between, utc_day
from leadledger.functions.marketing import channel_of
from leadledger.functions.text import is_non_empty
from leadledger.ledger import Ledger
from leadledger.operators.joins import skew_join
from leadledger.operators.leads import CLICK_KEY
from leadledger.storage.scratch import cached
from leadledger.storage.table import TableSpec
from leadledger.storage.warehouse import Warehouse
from leadledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_merge_stream

LEAD_INTAKE_PAIRS = TableSpec(
    "live/lead_intake_pairs",
    """intake_id bigint, lead_id bigint, tenant_id bigint, channel string, campaign_name string,
    lag_hours double""",
)
CLICK_EVENTS = TableSpec(
    "live/click_events",
    """tenant_id bigint, click_id string, is_lead boolean, id bigint, happened_at timestamp,
    channel string, campaign_name string, month date""",
    partition_by=("month",),
)


def follow_pairs(
    ledger: Ledger, warehouse: Warehouse, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends each lead-intake pair within the lookback window exactly once.

    A pair is emitted by the micro-batch containing whichever event arrives second. Only month
    partitions within the lookback window of the batch's event dates are read.
    """
    lookback_days = ledger.settings.lookback_days
    pairs_table = warehouse.table(LEAD_INTAKE_PAIRS)
    events_table = warehouse.table(CLICK_EVENTS)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        day = utc_day("happened_at")
        month_bounds = explode(
            array(trunc(day - lookback_days, "month"), day + lookback_days)
        ).alias("month")
        existing_events = events_table.read_range(
            "month", batch_df.select(month_bounds)
        )
        unseen_events = batch_df.distinct().join(
            existing_events, ["is_lead", "id"], "left_anti"
        )
        with cached(unseen_events) as new_events:
            candidates = skew_join(
                existing_events,
                new_events.select(*CLICK_KEY).distinct(),
                CLICK_KEY,
                "left_semi",
            )
            new_lead_pairs = _join_leads_to_intakes(
                new_events, new_events.unionByName(candidates), lookback_days
            )
            existing_lead_pairs = _join_leads_to_intakes(
                candidates, new_events, lookback_days
            )
            # Write the events last: until they are committed, a replay still treats them as new.
            pairs_table.append(new_lead_pairs.unionByName(existing_lead_pairs), label)
            events_table.append(new_events, label)

    return start_merge_stream(
        _read_click_events(ledger, trigger),
        merge_batch,
        warehouse,
        "lead_intake_pairs",
        trigger,
    )


def _read_click_events(ledger: Ledger, trigger: TriggerConfig) -> DataFrame:
    """Union the lead and intake streams, keeping only events that have a click ID."""
    leads = ledger.tables.stream("lead_captures", trigger.files_per_trigger).select(
        *CLICK_KEY,
        lit(True).alias("is_lead"),
        col("lead_id").alias("id"),
        col("captured_at").alias("happened_at"),
        channel_of("channel_group", ledger.settings).alias("channel"),
        "campaign_name",
    )
    intakes = ledger.tables.stream("patient_intakes", trigger.files_per_trigger).select(
        *CLICK_KEY,
        lit(False).alias("is_lead"),
        col("intake_id").alias("id"),
        col("intake_at").alias("happened_at"),
    )
    events = leads.unionByName(intakes, allowMissingColumns=True)
    month = trunc(utc_day("happened_at"), "month")
    return events.where(is_non_empty("click_id")).withColumn("month", month)


def _join_leads_to_intakes(
    lead_events: DataFrame, intake_events: DataFrame, lookback_days: int
) -> DataFrame:
    """Join leads to the intakes with the same click ID that follow within `lookback_days`.

    This is a binned range join: the join key includes the lead's ten-day bin, and each intake is
    exploded to every bin in its lookback window. This spreads hot click IDs across tasks and
    produces few out-of-range pairs.
    """

    def get_time_bin(days_back: int = 0) -> Column:
        epoch_micros = unix_micros("happened_at") - days_back * MICROS_PER_DAY
        return floor(epoch_micros / (10 * MICROS_PER_DAY))

    leads = lead_events.where("is_lead").select(
        *CLICK_KEY,
        get_time_bin().alias("stretch"),
        col("id").alias("lead_id"),
        col("happened_at").alias("captured_at"),
        "channel",
        "campaign_name",
    )
    intakes = intake_events.where(~col("is_lead")).select(
        *CLICK_KEY,
        explode(sequence(get_time_bin(lookback_days), get_time_bin())).alias("stretch"),
        col("id").alias("intake_id"),
        col("happened_at").alias("intake_at"),
    )
    return (
        skew_join(leads, intakes, [*CLICK_KEY, "stretch"])
        .withColumn("lag_hours", hours_between("captured_at", "intake_at"))
        .where(col("lag_hours").between(0, 24 * lookback_days))
    )
