"""Tests for bucketed staging tables: skew handling and row preservation across writes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import input_file_name

from leadledger import Warehouse
from leadledger.sources.schemas import BUCKET_LABEL, BUCKET_SLICE
from leadledger.storage import buckets, layout
from tests.builders import ad, make_df, stopping_at
from tests.compare import collect_sorted


def test_skewed_label_is_spread_across_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_SLICE_ROWS", 100)
    monkeypatch.setattr(buckets, "MIN_SLICED_BYTES", 0)
    rows = [
        ad("2026-03-02", "Bend" if n % 2 else f"other {n}", clicks=n)
        for n in range(8000)
    ]
    table = warehouse.table(layout.STAGED_ADS)
    table.replace(make_df(spark, "ad_spend", rows))
    rows_per_file = [
        count for _, count in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 8000 and max(rows_per_file) < 2000


def test_writes_preserve_bucketing_across_sessions_and_special_paths(spark, tmp_path):
    other_session = spark.newSession()
    root = str(tmp_path / "it's my root")
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    rows = [
        ad("2026-03-02", name, tenant_id=n) for n in (1, 2) for name in ("a", "b", None)
    ]
    Warehouse(spark, root).table(layout.STAGED_ADS).replace(
        make_df(spark, "ad_spend", rows)
    )
    table = Warehouse(other_session, root).table(layout.STAGED_ADS)
    with stopping_at(layout.STAGED_ADS):
        table.append(make_df(other_session, "ad_spend", rows))
    table.append(make_df(other_session, "ad_spend", rows[:3]))
    table.upsert(
        make_df(other_session, "ad_spend", []),
        replacing=make_df(other_session, "ad_spend", rows[3:]),
    )
    counts_df = table.read().groupBy("tenant_id", BUCKET_LABEL, BUCKET_SLICE).count()
    assert collect_sorted(counts_df) == [(1, "", 0, 2), (1, "a", 0, 2), (1, "b", 0, 2)]
