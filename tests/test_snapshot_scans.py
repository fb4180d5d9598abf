"""Tests that snapshots for multiple run dates process their shared rows only once."""

from __future__ import annotations

from datetime import timedelta

from leadledger import Tables
from leadledger.jobs.snapshots import take_snapshots
from leadledger.storage import layout
from tests.builders import NOW, markets, tenant, visit, write_tables
from tests.compare import measured_stages, collect_sorted


def test_snapshots_classify_rows_once_and_exclude_later_loads(
    spark, tmp_path, warehouse
):
    run_times = [NOW - timedelta(weeks=weeks) for weeks in (2, 1, 0)]
    load_times = [
        run_time - timedelta(seconds=offset)
        for run_time in run_times
        for offset in (0, 1)
    ]
    visits = [
        visit("2026-03-02", "Bend", loaded_at=load_time) for load_time in load_times
    ] * 500
    rows = {
        "tenants": [tenant()],
        "markets": markets(bend=["Bend"]),
        "web_traffic": visits,
    }
    tables = Tables(spark, write_tables(tmp_path, **rows))
    run_dates = [ts.date() for ts in run_times]
    with measured_stages(spark) as stages:
        take_snapshots(tables, warehouse, run_dates, [layout.ATTRIBUTED_SNAPSHOT])
    snapshot_dfs = [
        warehouse.snapshot(day).table(layout.ATTRIBUTED_SNAPSHOT).read()
        for day in run_dates
    ]
    assert [collect_sorted(df, "leads") for df in snapshot_dfs] == [
        [(500,)],
        [(1500,)],
        [(2500,)],
    ]
    assert (
        len(visits) <= sum(stage.inputRecords() for stage in stages) < 2 * len(visits)
    )
