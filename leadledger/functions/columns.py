"""Generic helpers for building and caching Column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter, so a document would be
    re-parsed for every condition on it. Wrapping the expression in a generator blocks the pushdown.
    Only one such column is allowed per select.
    """
    return explode(array(expr))


def reusable(func: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a function that builds a Column expression from column names and settings.

    Each expression node takes several JVM calls to build, which jobs and every streaming
    micro-batch would otherwise repeat for the same few expressions.
    """
    cached_func = lru_cache(maxsize=256, typed=True)(func)

    @wraps(func)
    def wrapper(*args: object, **kwargs: object) -> Column:
        is_hashable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_func if is_hashable else func)(*args, **kwargs)

    return wrapper
