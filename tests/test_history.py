"""Tests for restatements, snapshots and incremental updates across multiple runs."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from leadledger import Ledger
from leadledger.jobs import history, snapshots
from leadledger.plans.history.queries import incremental_attribution_refresh
from leadledger.storage import layout
from tests.builders import (
    NOW,
    ad,
    batch,
    make_df,
    markets,
    page,
    result,
    stopping_at,
    summary,
    make_tables,
    tenant,
    visit,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted

BASE_TABLES = {"tenants": [tenant()], "markets": markets(oregon=["Bend"])}


def test_traffic_restatement_clears_dates_missing_from_extract(spark, warehouse):
    seed = [
        visit("2026-02-27", "before"),
        visit("2026-02-28", "withdrawn"),
        visit(None, "undated"),
    ]
    first_page = page(
        1,
        [["20260301", "", "slid out"], ["20260601", "", "first"], ["x", "", "bad day"]],
    )
    tables = make_tables(spark, web_traffic=seed, traffic_pages=[first_page])
    after_first = [("before",), ("first",), ("slid out",), ("undated",)]
    for _ in range(2):
        assert (
            collect_sorted(history.restate_traffic(tables, warehouse), "city")
            == after_first
        )

    second_page = page(
        2, [["20260602", "", "second"]], fetched_at=NOW + timedelta(weeks=1)
    )
    tables = make_tables(
        spark, web_traffic=seed, traffic_pages=[first_page, second_page]
    )
    with stopping_at(layout.TRAFFIC_HISTORY):
        history.restate_traffic(tables, warehouse)
    assert (
        collect_sorted(warehouse.table(layout.TRAFFIC_HISTORY).read(), "city")
        == after_first
    )
    assert collect_sorted(history.restate_traffic(tables, warehouse), "city") == [
        ("before",),
        ("second",),
        ("slid out",),
        ("undated",),
    ]


def test_ad_restatement_is_idempotent(spark, warehouse):
    tables = make_tables(
        spark,
        tenants=[tenant()],
        ad_spend=[
            ad("2026-06-01", "corrected"),
            ad("2026-06-01", "gone"),
            ad(None, "undated"),
            ad("2026-06-01", "other tenant", tenant_id=2),
        ],
        campaign_batches=[
            batch(1, [result("2026-06-01", n) for n in ("corrected", "new")])
        ],
    )
    changes = [("corrected", "changed"), ("gone", "removed"), ("new", "added")]
    for expected in (changes, []):
        changes_df = history.restate_ads(tables, warehouse)
        assert collect_sorted(changes_df, "campaign_name", "change_kind") == expected
        assert collect_sorted(
            warehouse.table(layout.AD_HISTORY).read(), "campaign_name", "cost"
        ) == [
            ("corrected", 1),
            ("new", 1),
            ("other tenant", 100),
            ("undated", 100),
        ]


def test_incremental_update_writes_only_affected_months_once(
    spark, warehouse, sample_dir
):
    for _ in range(2):
        updated_df = incremental_attribution_refresh(spark, sample_dir, warehouse.root)
    assert_matches_sql(updated_df, "incremental_attribution_refresh", sample_dir)
    _, update_dir = warehouse.table(layout.ATTRIBUTION).folders()
    written_count = spark.read.parquet(update_dir).count()
    assert written_count == updated_df.where("refreshed").count() < updated_df.count()


@pytest.mark.parametrize("stopped", [layout.ATTRIBUTION, layout.ATTRIBUTION_BASIS])
def test_weekly_updates_count_rows_exactly_once_after_interrupted_run(
    spark, warehouse, stopped
):
    def run_update(weeks: int):
        load_times = [NOW + timedelta(weeks=n, microseconds=n) for n in range(weeks)]
        traffic = [visit("2026-03-02", "Bend", loaded_at=time) for time in load_times]
        tables = make_tables(spark, web_traffic=traffic, **BASE_TABLES)
        return history.update_attribution(tables, warehouse, NOW)

    assert collect_sorted(run_update(1), "leads") == [(1,)]
    with stopping_at(stopped):
        run_update(2)
    for weeks in (3, 3, 4):
        assert collect_sorted(run_update(weeks), "leads") == [(weeks,)]


def test_incremental_update_matches_batch_after_tied_late_and_deleted_loads(
    spark, warehouse
):
    config_tables = {"tenants": [tenant(1), tenant(2)]}
    config_tables["markets"] = markets(1, oregon=["Bend"]) + markets(2, oregon=["Bend"])

    def run_update(days: int, traffic: list, outcomes: list) -> list[tuple]:
        tables = make_tables(
            spark, web_traffic=traffic, monthly_outcomes=outcomes, **config_tables
        )
        stored_df = history.update_attribution(
            tables, warehouse, NOW + timedelta(days=days)
        )
        assert_rows_equal(stored_df.drop("written_by"), Ledger(tables).attributed)
        write_days_df = stored_df.selectExpr(
            "tenant_id", "month", "substr(written_by, 9, 2)"
        )
        return collect_sorted(write_days_df.distinct())

    march = visit("2026-04-05", "Bend")
    april = visit("2026-04-06", "Bend")
    late_visit = visit(
        "2026-03-02", "Bend", tenant_id=2, loaded_at=NOW - timedelta(weeks=9)
    )
    outcomes = summary((2026, 4, "oregon", 3))
    assert run_update(0, [march, april], []) == [
        (1, "2026-03", "08"),
        (1, "2026-04", "08"),
    ]
    assert run_update(
        1, [march, march, april, visit("2026-04-06", "Elsewhere"), late_visit], []
    ) == [
        (1, "2026-03", "09"),
        (1, "2026-04", "08"),
        (2, "2026-03", "09"),
    ]
    assert run_update(2, [march, march, april], outcomes) == [
        (1, "2026-03", "10"),
        (1, "2026-04", "10"),
    ]
    assert run_update(3, [march, march, april], summary((2026, 4, "oregon", 5))) == [
        (1, "2026-03", "10"),
        (1, "2026-04", "11"),
    ]


def test_new_market_rules_reclassify_rows_and_restate_fact_idempotently(
    spark, warehouse
):
    tokens = {"idaho": ["Boise", "Bend East"], "oregon": ["Bend"]}
    tables = make_tables(
        spark,
        tenants=[tenant(secondary_market="oregon")],
        markets=markets(pending=["idaho"], **tokens),
        web_traffic=[
            *[visit("2026-04-01", "Bend East")] * 2,
            visit("2026-04-01", "Bend East", property="secondary"),
            visit(None, "Boise"),
        ],
        ad_spend=[ad("2026-04-06", "Boise", 40)],
    )
    new_markets_df = make_df(spark, "markets", markets(**tokens))
    for _ in range(2):
        assert collect_sorted(
            history.restate_markets(tables, new_markets_df, warehouse)
        ) == [
            (1, "2026-03", "oregon", "idaho", 2, 20, 2, 0),
            (1, "2026-04", "unclassified", "idaho", 1, 0, 0, 40),
        ]
        restated_df = warehouse.table(layout.RESTATED_FACT).read()
        assert collect_sorted(restated_df, "market", "sessions", "spend") == [
            ("idaho", 0, 40),
            ("idaho", 20, 0),
            ("oregon", 10, 0),
        ]


def test_backfill_overwrites_only_covered_months(spark, warehouse):
    for days, leads in ((["2026-03-02", "2026-04-06"], 1), (["2026-04-06"], 7)):
        traffic = [visit(day, "Bend", leads=leads) for day in days]
        tables = make_tables(spark, web_traffic=traffic, **BASE_TABLES)
        stored_df = history.backfill_kpis(Ledger(tables), warehouse)
    overview_df = stored_df.where("level = 'overview'")
    assert collect_sorted(overview_df, "month", "total_leads") == [
        ("2026-03", 1),
        ("2026-04", 7),
    ]


def test_snapshot_rerun_overwrites_only_its_run_date(spark, warehouse):
    today = NOW.date()
    next_week = NOW.date() + timedelta(weeks=1)
    for run_dates, count in (([today, next_week], 1), ([next_week], 3)):
        tables = make_tables(
            spark, web_traffic=[visit("2026-06-01", "Bend")] * count, **BASE_TABLES
        )
        snapshots.take_snapshots(tables, warehouse, run_dates, snapshots.RAW_DATASETS)
    inventory_df = snapshots.snapshot_inventory(warehouse)
    assert collect_sorted(inventory_df, "run_date", "row_count") == [
        (today, 1),
        (next_week, 3),
    ]

    replayed_df = snapshots.replay_previous_snapshot(tables, warehouse, next_week)
    assert collect_sorted(replayed_df, "run_date", "total_leads") == [(today, 1)]
    assert (
        collect_sorted(snapshots.replay_previous_snapshot(tables, warehouse, today))
        == []
    )


def test_first_snapshot_drift_reports_all_rows_as_added(spark, warehouse):
    tables = make_tables(
        spark, web_traffic=[visit("2026-06-01", "Bend")], **BASE_TABLES
    )
    snapshots.take_snapshots(
        tables, warehouse, [date(2026, 6, 8)], [layout.FACT_SNAPSHOT]
    )
    drift_df = snapshots.drift_since_previous(warehouse, date(2026, 6, 8))
    assert collect_sorted(drift_df, "drift", "restated") == [("added", False)]
