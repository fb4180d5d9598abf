"""Time-series operators: period lags, previous-value lookups and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    struct,
    unix_date,
    unix_micros,
    when,
)

_SLOT_MICROS = 10_000_000


def lag_period(
    value: Column | str, keys: Sequence[str], index: Column, step: int = 1
) -> Column:
    """Return the value exactly one `step` earlier in the series, or null if that row is missing.

    Intended for series with one row per period, which keeps window partitions small.
    """
    window = Window.partitionBy(*keys).orderBy(index)
    return when(lag(index).over(window) == index - step, lag(value).over(window))


def lag_week(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the value from the row in the series whose `period_start` is exactly 7 days earlier."""
    return lag_period(value, keys, unix_date("period_start"), step=7)


def with_previous_value(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `previous`: the last non-null `value` among a key's earlier events.

    Events are ordered by `instant`, in microseconds, then by `tiebreak`. A single window per key
    would send all events of a hot key to one task, so each key is split into ten-second slots and
    windows run within a slot. Only each slot's last value goes through a per-key window, whose
    size is bounded by the time range. Events with a null key or instant are dropped.
    """
    slot_key = [*keys, "slot"]
    slot = floor(col("instant") / _SLOT_MICROS).alias("slot")
    # Both branches below read exactly these rows and columns, so they reuse one shuffle.
    slotted_events = (
        events.select(*keys, "instant", "tiebreak", "value", slot)
        .where(_all_not_null(slot_key))
        .repartition(*slot_key)
    )

    def last_preceding_value(partition_by: Sequence[str], *order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return last("value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    sort_key = when(col("value").isNotNull(), struct("instant", "tiebreak"))
    carried_forward = (
        slotted_events.groupBy(*slot_key)
        .agg(max_by("value", sort_key).alias("value"))
        .select(*slot_key, last_preceding_value(keys, "slot").alias("carried"))
        .where(col("carried").isNotNull())
    )
    previous = coalesce(
        last_preceding_value(slot_key, "instant", "tiebreak"), "carried"
    )
    return slotted_events.join(carried_forward, slot_key, "left").select(
        *keys, "instant", "tiebreak", "value", previous.alias("previous")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    payload: Column,
    forward: bool = False,
) -> DataFrame:
    """Add `match` to each probe row: the payload of its key's latest event at or before it, or null.

    With `forward`, match the earliest event at or after it instead. Timestamp ties are broken by
    the greatest payload, and null keys never match. To avoid generating row pairs, both sides are
    unioned into one timeline and payloads are forward-filled. Probe rows keep all their columns
    in a struct, so no join back to the input is needed.
    """

    def to_instant(time_col: str) -> Column:
        return (-unix_micros(time_col) if forward else unix_micros(time_col)).alias(
            "instant"
        )

    def make_tiebreak(probe: Column, value: Column) -> Column:
        """Build the tiebreaker. Events have a null `probe`, so they sort before probes on ties."""
        return struct(probe.alias("probe"), value.alias("value")).alias("tiebreak")

    can_match = _all_not_null([*keys, probe_time])
    null_col = lit(None)
    event_rows = events.select(
        *keys,
        to_instant(event_time),
        make_tiebreak(null_col, payload),
        payload.alias("value"),
    )
    probe_rows = probes.where(can_match).select(
        *keys,
        to_instant(probe_time),
        make_tiebreak(struct(*probes.columns), null_col),
        null_col,
    )
    filled = with_previous_value(event_rows.union(probe_rows), keys).where(
        isnotnull("tiebreak.probe")
    )
    matched = filled.select("tiebreak.probe.*", col("previous").alias("match"))
    return matched.unionByName(probes.where(~can_match), allowMissingColumns=True)


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, columns))
