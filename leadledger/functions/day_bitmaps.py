"""Bitmaps that track which days of a period have data, using one bit per day.

Unlike distinct counts, bitmaps are mergeable, so they can be rolled up alongside the sums in every
aggregation and used afterwards to detect missing days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    date_add,
    datediff,
    getbit,
    instr,
    length,
    lit,
    reverse,
    sequence,
    transform,
)

from leadledger.functions.columns import as_column

_MAX_PERIOD_DAYS = 31


def day_bit(day: Column | str, start: Column | str) -> Column:
    """Return the bitmask for `day` in the period beginning at `start`, or null if `day` is null."""
    return call_function("shiftleft", lit(1), datediff(day, start))


def bitmap_to_days(bitmap: Column | str, start: Column | str) -> Column:
    """Decode a bitmap into an ascending array of the dates whose bits are set."""
    offsets = sequence(lit(0), lit(_MAX_PERIOD_DAYS - 1))
    set_offsets = F.filter(
        offsets, lambda offset: getbit(as_column(bitmap), offset) == 1
    )
    return transform(set_offsets, lambda offset: date_add(start, offset))


def missing_days(bitmap: Column | str, start: Column | str) -> Column:
    """Count the days without data between the first and last day with data.

    This is an aggregate expression that expects one row per period.
    """
    bits = F.bin(bitmap)
    first_day = date_add(start, instr(reverse(bits), "1") - 1)
    last_day = date_add(start, length(bits) - 1)
    return datediff(F.max(last_day), F.min(first_day)) + 1 - F.sum(bit_count(bitmap))
