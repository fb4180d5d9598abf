"""Tests that staging shuffles raw rows once, in packed form, and reads them without reshuffling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from leadledger import Tables, Warehouse
from leadledger.sources import extracts, traffic_reports
from leadledger.storage import buckets, layout, transport
from tests.builders import NOW, ad, make_df, page
from tests.compare import assert_rows_equal, measured_stages, physical_plan


def test_repartition_packed_preserves_rows_and_assigns_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(transport, "_HELD_BYTES", 1)
    for name in ("web_traffic", "ad_spend"):
        df = Tables(spark, awkward_dir)[name]
        partition_id = pmod(F.hash("date"), lit(5))
        repartitioned_df = transport.repartition_packed(df, 5, partition_id)
        assert_rows_equal(
            repartitioned_df.select("*", spark_partition_id()),
            df.select("*", partition_id),
        )
        assert transport.repartition_packed(df.limit(0), 5, partition_id).isEmpty()


def test_large_load_avoids_row_level_shuffle_on_write_and_read(outgrown, monkeypatch):
    monkeypatch.setattr(buckets, "MIN_SLICED_BYTES", 0)
    ads = [
        ad("2026-03-02", f"c{n % 5}", clicks=n, tenant_id=n % 2) for n in range(4000)
    ]
    table = Warehouse(outgrown).table(layout.STAGED_ADS)
    with measured_stages(outgrown) as stages:
        table.replace(make_df(outgrown, "ad_spend", ads))
        table.upsert(make_df(outgrown, "ad_spend", ads[:1]))
        assert_rows_equal(
            table.read().select("clicks"), [(n,) for n in (0, *range(1, 4000, 2))]
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2000


def test_get_latest_responses_does_not_shuffle_bodies(outgrown):
    pages = [page(n, fetched_at=NOW - timedelta(weeks=n)) for n in range(3)]
    pages = make_df(outgrown, "traffic_pages", pages)
    latest_df = extracts.get_latest_responses(pages, traffic_reports.SERIES)
    assert "SortMergeJoin" not in physical_plan(latest_df)
    assert_rows_equal(latest_df.select("page_id"), [(0,)])
