"""Numeric parsing, safe division and deterministic rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, expr, lit, when

from leadledger.functions.columns import as_column, reusable
from leadledger.functions.text import matches, trimmed

MONEY_TYPE = "decimal(18,6)"
MONEY_TOTAL_TYPE = "decimal(28,6)"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_NUMBER_PATTERN = r"[0-9]{1,14}+(?:\.[0-9]*+)?"
_NUMBER_LIMIT = 1e15

# The low-order bits of a floating-point sum depend on the order of addition, so values are
# quantized to 8 decimal places before they are rounded or compared with zero.
_ROUNDED_TYPE = "decimal(38,8)"
_ZERO_TOLERANCE = 5e-9


@reusable
def parse_number(cell: Column | str) -> Column:
    """Parse decimal or scientific notation, returning null if invalid or at least 1e15 in magnitude.

    A plain cast is too lenient for manually entered cells: it accepts 'NaN', 'Infinity' and '5d'.
    """
    cell = as_column(cell)
    text = trimmed(cell)
    value = text.try_cast("double")
    # Fast path: nearly all cells are plain digits, which need no trimming or range check.
    return when(matches(cell, _PLAIN_NUMBER_PATTERN), cell.try_cast("double")).when(
        matches(text, _NUMBER_PATTERN) & (F.abs(value) < _NUMBER_LIMIT), value
    )


@reusable
def number_or_zero(cell: Column | str) -> Column:
    """Parse a cell as a number, defaulting to 0 if it is invalid."""
    return or_zero(parse_number(cell))


@reusable
def integer_or_zero(cell: Column | str) -> Column:
    """Parse a cell as a number and truncate it toward zero, defaulting to 0 if it is invalid."""
    return number_or_zero(cell).cast("bigint")


@reusable
def whole_number(value: Column | str, min_value: int, max_value: int) -> Column:
    """Cast to int if the value is integral and within the inclusive bounds, else return null."""
    value = as_column(value)
    return when(
        value.between(min_value, max_value) & (value % 1 == 0), value.cast("int")
    )


@reusable
def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


@reusable
def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinite doubles with 0."""
    return when(F.abs(value) < float("inf"), as_column(value)).otherwise(0.0)


def micros_to_currency(micros: Column) -> Column:
    """Convert integer micros (millionths of a currency unit) to an exact decimal amount."""
    return (micros.cast("decimal(18,0)") * expr("0.000001")).cast(MONEY_TYPE)


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]


@reusable
def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def settled(value: Column | str) -> Column:
    """Quantize the value to a decimal with 8 places."""
    return as_column(value).try_cast(_ROUNDED_TYPE)


def rounds_to_zero(value: Column | str) -> Column:
    """Check whether the value rounds to 0 at 8 decimal places."""
    return F.abs(value) < _ZERO_TOLERANCE


@reusable
def rounded(value: Column | str, scale: int) -> Column:
    """Quantize the value to 8 decimal places, then round half to even at `scale` places.

    A double that overflows the decimal type has no fractional part and is returned unchanged.
    """
    return coalesce(bround(settled(value), scale).cast("double"), value)


@reusable
def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null unless the divisor is positive."""
    divisor = as_column(divisor).cast("double")
    return when(divisor > 0, as_column(dividend).cast("double") / divisor)


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, returning null unless the divisor is positive when rounded to 8 decimal places."""
    divisor = as_column(divisor)
    return when(divisor >= _ZERO_TOLERANCE, as_column(dividend) / divisor)


def relative_change(current: Column | str, prior: Column) -> Column:
    """Return `current / prior - 1` rounded to 4 places, or null unless `prior` is positive."""
    return rounded(ratio(current, prior) - 1, 4)


def exceeds_share(count: Column | str, total: Column | str, share: float) -> Column:
    """Check whether `count` exceeds `share` of `total`, using decimals for an exact threshold."""
    return as_column(count) > as_column(total) * lit(share).cast("decimal(16,8)")
