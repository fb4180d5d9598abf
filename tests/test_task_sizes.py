"""Tests for partition sizing from raw input through to the attributed fact table."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from leadledger import Ledger, Tables
from leadledger.operators import joins
from leadledger.session import get_task_slots
from tests.builders import markets, tenant, visit, write_tables
from tests.compare import assert_rows_equal, physical_plan


def chain(spark, data_dir) -> Ledger:
    """Build a ledger for one tenant with visits from 4000 cities in a single market."""
    visits = [visit("2026-03-02", f"Bend {n}") for n in range(4000)]
    table_rows = {
        "tenants": [tenant()],
        "markets": markets(bend=["Bend"]),
        "web_traffic": visits,
    }
    return Ledger(Tables(spark, write_tables(data_dir, **table_rows)))


def test_rules_are_broadcast_when_measured_size_is_small(outgrown, tmp_path):
    classified_df = chain(outgrown, tmp_path).classified
    assert "SortMergeJoin" not in physical_plan(classified_df)
    assert_rows_equal(classified_df.groupBy("market").count(), [("bend", 4000)])


def test_large_tenant_avoids_skew_when_rules_exceed_broadcast_limit(
    outgrown, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 10)
    outgrown.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    classified_df = chain(outgrown, tmp_path).classified.where("market = 'bend'")
    partition_sizes = [
        size
        for _, size in classified_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert "Broadcast" not in physical_plan(classified_df)
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_attribution_task_count_scales_with_input_size(outgrown, tmp_path, monkeypatch):
    ledger = chain(outgrown, tmp_path)
    min_tasks = 3 * get_task_slots(outgrown)
    monkeypatch.setattr(
        joins,
        "TENANT_TASK_BYTES",
        joins.estimate_input_bytes(ledger.cells) // min_tasks,
    )
    assert ledger.attributed.rdd.getNumPartitions() >= min_tasks
