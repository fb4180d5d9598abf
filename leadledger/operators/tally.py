"""Collect row counts as observed metrics to validate a downstream step without a second scan."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_multiply, try_sum


class RowCountObserver:
    """Record the row count and a tenant ID checksum when an action reads `rows`."""

    def __init__(self, rows: DataFrame):
        # An `Observation` would make the session unserializable, which breaks MLlib models.
        self._name = f"tally-{uuid.uuid4().hex}"
        self.rows = rows.observe(self._name, *_figures(lit(1)))

    def agrees_with(self, aggregated: DataFrame) -> bool:
        """Check each tenant's `row_count` in an aggregate of `rows` against the observed metrics.

        Returns False on a mismatch, including when Spark reported no metrics or double-counted a
        retried task. This scans the source rows unless `aggregated` is cached.
        """
        totals = aggregated.agg(*_figures(col("row_count")))
        (actual,) = totals.collect()
        metrics_option = totals._jdf.queryExecution().observedMetrics().get(self._name)
        if metrics_option.isEmpty() or None in list(actual):
            return False
        observed = metrics_option.get()
        return list(actual) == [observed.get(index) for index in range(observed.size())]


def _figures(count: Column) -> list[Column]:
    checksum = try_multiply(F.hash("tenant_id").cast("bigint"), count)
    return [try_sum(count).alias("row_count"), try_sum(checksum).alias("checksum")]
