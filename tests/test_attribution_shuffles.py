"""Tests that joining monthly patient counts keeps the fact table partitioned by tenant."""

from __future__ import annotations

import re

from leadledger import Ledger
from tests.builders import markets, summary, tenant, visit, write_tables
from tests.compare import assert_rows_equal, physical_plan


def test_summary_join_key_is_tenant_only(outgrown, tmp_path):
    summary_rows = summary(
        (2026, 3, "bend", 9, 1), (2026, 3, "bend", 4, 1), (2026, 3, None, 7, 1)
    )
    visits = [visit(day, "Bend") for day in ("2026-03-02", "2026-03-09", "2026-04-06")]
    tables = {
        "markets": markets(bend=["Bend"]),
        "web_traffic": visits,
        "monthly_outcomes": summary_rows,
    }
    fact_df = Ledger.open(
        outgrown, write_tables(tmp_path, tenants=[tenant()], **tables)
    ).attributed
    assert not re.search(r"Join \[.*month", physical_plan(fact_df))
    assert_rows_equal(
        fact_df.select("month", "attributed_patients"),
        [("2026-03", 2.0), ("2026-03", 2.0), ("2026-04", 0.0)],
    )
