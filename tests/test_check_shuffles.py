"""Tests that data quality check aggregations include only each source's own measures."""

from __future__ import annotations

from leadledger import Ledger
from tests.builders import ad, markets, tenant, visit, write_tables
from tests.compare import assert_rows_equal, physical_plan


def test_traffic_aggregation_excludes_ad_measures(outgrown, tmp_path):
    day = "2026-03-02"
    tables = {"web_traffic": [visit(day, "Bend")], "ad_spend": [ad(day, "Bend", -5)]}
    data_dir = write_tables(
        tmp_path, tenants=[tenant()], markets=markets(bend=["Bend"]), **tables
    )
    cells_df = Ledger.open(outgrown, data_dir).source_cells
    partial_aggs = [
        line
        for line in physical_plan(cells_df).splitlines()
        if "partial_sum(sessions" in line
    ]
    assert sum("clicks" not in line for line in partial_aggs) == 2
    assert_rows_equal(
        cells_df.select(
            "source", "market", "sessions", "spend", "clicks", "negative_cost"
        ),
        [("ads", "bend", 0, -5, 10, 1), ("traffic_main", "bend", 10, 0, 0, 0)],
    )
