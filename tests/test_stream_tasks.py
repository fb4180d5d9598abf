"""Tests that attribution of a large micro-batch is distributed across multiple tasks."""

from __future__ import annotations

from leadledger import Ledger, Warehouse
from leadledger.jobs.history import add_to_attribution
from leadledger.operators import joins
from leadledger.streaming.rollups import LIVE_ATTRIBUTION
from tests.builders import markets, tenant, visit, write_tables
from tests.compare import assert_rows_equal, measured_stages


def test_task_count_scales_with_size_of_initial_and_subsequent_batches(
    outgrown, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "TENANT_TASK_BYTES", 1)
    monkeypatch.setattr(joins, "MAX_TENANT_TASKS", 23)
    table_rows = {
        "markets": markets(bend=["Bend"]),
        "web_traffic": [visit("2026-03-02", "Bend")],
    }
    ledger = Ledger.open(
        outgrown, write_tables(tmp_path, tenants=[tenant()], **table_rows)
    )
    table = Warehouse(outgrown).table(LIVE_ATTRIBUTION)
    for label in ("first", "second"):
        with measured_stages(outgrown) as stages:
            add_to_attribution(ledger.fact_of(ledger.activity), ledger, table, label)
        assert 23 in [stage.numTasks() for stage in stages if stage.outputRecords()]
    assert_rows_equal(table.read().select("market", "leads"), [("bend", 2.0)])
