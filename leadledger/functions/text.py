"""Helpers for cleaning and normalizing manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower

from leadledger.functions.columns import as_column, reusable

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


@reusable
def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return a filter predicate that keeps non-null, non-empty strings."""
    return as_column(text) != ""


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


@reusable
def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in trim removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


@reusable
def normalized_key(text: Column | str) -> Column:
    """Normalize a manually entered name for comparison: trimmed, lowercase and never null."""
    return lower(trimmed(or_empty(text)))
