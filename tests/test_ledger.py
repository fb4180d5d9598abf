"""Tests for the pipeline from staged rows to KPIs, with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadledger import Cadence, Ledger, Settings, Tables
from leadledger.config import ALL
from leadledger.operators.token_index import MAX_COMPILED_TOKENS
from leadledger.operators.date_windows import build_tenant_windows
from leadledger.operators.kpis import KPI_METRICS, get_reporting_months
from leadledger.operators.trends import compute_monthly_roi
from leadledger.plans.facts.queries import weekly_fact
from leadledger.quality.reconciliation import reconcile_costs, reconcile_outcomes
from tests.builders import ad, make_df, markets, summary, make_tables, tenant, visit
from tests.compare import assert_rows_equal, collect_sorted

MARKETS = markets(
    pending=["utah"],
    utah=["UT", "Provo"],
    maine=["ME", "Bangor", "Augusta"],
    oregon=["OR", "Eugene"],
    idaho=["ID", "Boise"],
)


def make_ledger(spark, settings=Settings(), cadence=Cadence.WEEKLY, **rows) -> Ledger:
    tables = make_tables(spark, **{"tenants": [tenant()], "markets": MARKETS, **rows})
    return Ledger(tables, settings, cadence)


@pytest.fixture(scope="module")
def march() -> dict:
    """Two weeks of input rows for a tenant with a weekly fee of 1,000 (600 paid search, 400 organic)."""
    return {
        "web_traffic": [
            visit("2026-03-23", "Bangor", "Paid Search", 100, 6),
            visit("2026-03-24", "Augusta", "Cross-network", 20, 2),
            visit("2026-03-23", "Bangor", "Organic Search", 80, 2),
            visit("2026-03-25", "Eugene", "Organic Search", 60, 6),
            visit("2026-03-25", "Eugene", "Organic Social", 30, 5),
            visit("2026-03-26", "Tulsa", "Direct", 50, 9),
            visit("2026-04-01", "Bangor", "Organic Search", 70, 0),
            visit("2026-04-02", "Eugene", "Organic Search", 10, 0),
            visit("2026-04-02", "Eugene", "Direct", 40, 2),
        ],
        "ad_spend": [
            ad("2026-03-23", "ME - Brand", 300, conversions=7),
            ad("2026-03-24", "OR - Non-Brand", 100),
            ad("2026-03-24", "US - Generic", 999),
        ],
        "monthly_outcomes": summary(
            (2026, 3, "maine", 5, 20),
            (2026, 3, "oregon", 4, 16),
            (2026, 3, "idaho", 1, 4),
        ),
    }


def test_attributed_fact(spark, march):
    attributed_df = make_ledger(spark, **march).attributed.select(
        "period",
        "month",
        "market",
        "channel",
        "sessions",
        "leads",
        "media_spend",
        "agency_fee",
        "online_lead_share",
        "attributed_patients",
    )
    expected = [
        ("2026-W13", "2026-03", "maine", "organic", 80, 2, 0, 100, 0.2, 1),
        ("2026-W13", "2026-03", "maine", "paid_search", 120, 8, 300, 450, 0.8, 4),
        ("2026-W13", "2026-03", "oregon", "organic", 60, 6, 0, 300, 1, 3),
        ("2026-W13", "2026-03", "oregon", "other", 30, 5, 0, 0, 0, 0),
        ("2026-W13", "2026-03", "oregon", "paid_search", 0, 0, 100, 150, 0, 0),
        ("2026-W14", "2026-03", "maine", "organic", 70, 0, 0, 200, 0, 0),
        ("2026-W14", "2026-03", "oregon", "direct", 40, 2, 0, 0, 1, 1),
        ("2026-W14", "2026-03", "oregon", "organic", 10, 0, 0, 200, 0, 0),
    ]
    assert_rows_equal(attributed_df, expected)


def test_kpis_use_summary_patient_counts_except_at_channel_level(spark, march):
    kpis_df = make_ledger(spark, **march).kpis.where("level != 'market_channel'")
    expected = [
        (ALL, ALL, 10, 40, 1800, 400, 18.4444, 180, 33200, 10),
        ("maine", ALL, 5, 20, 1050, 300, 15.6667, 210, 16450, 15),
        ("oregon", ALL, 4, 16, 750, 100, 17.6667, 187.5, 13250, 6.25),
        (ALL, "paid_search", 4, 8, 1000, 400, 13, 250, 13000, 50),
        (ALL, "organic", 4, 8, 800, 0, 16.5, 200, 13200, 0),
        (ALL, "direct", 1, 2, 0, 0, None, 0, 3500, 0),
        (ALL, "other", 0, 5, 0, 0, None, None, 0, 0),
    ]
    assert_rows_equal(kpis_df.select("market", "channel", *KPI_METRICS), expected)


def test_monthly_cadence_uses_calendar_months_and_full_monthly_fee(spark, march):
    costed_df = make_ledger(spark, cadence=Cadence.MONTHLY, **march).costed
    fees_df = costed_df.groupBy("period", "month").agg(F.sum("agency_fee"))
    assert_rows_equal(
        fees_df, [("2026-03", "2026-03", 4330), ("2026-04", "2026-04", 0.4 * 4330)]
    )


@pytest.mark.parametrize(
    "costs, fees", [((-5, 10, 30), (0, 150, 450)), ((-5, 0, 0), (200, 200, 200))]
)
def test_fee_allocation_ignores_negative_weights(spark, costs, fees):
    ads = [
        ad("2026-03-23", name, cost) for name, cost in zip(("ID", "ME", "OR"), costs)
    ]
    costed_df = make_ledger(spark, ad_spend=ads).costed
    assert_rows_equal(
        costed_df.select("market", "agency_fee"),
        zip(("idaho", "maine", "oregon"), fees),
    )


def test_duplicate_summary_rows_use_latest_for_attribution_and_sum_for_kpis(spark):
    outcomes = summary((2026, 3, "maine", 5, 20), (2026, "03", " Maine", 7, 20))
    ledger = make_ledger(
        spark, web_traffic=[visit("2026-03-02", "Bangor")], monthly_outcomes=outcomes
    )
    assert collect_sorted(ledger.attributed, "attributed_patients") == [(7,)]
    assert collect_sorted(ledger.overview, "online_new_patients") == [(12,)]


def test_month_missing_from_summary_has_roi_of_minus_one(spark):
    ledger = make_ledger(spark, web_traffic=[visit("2026-03-02", "Bangor", leads=3)])
    assert collect_sorted(ledger.attributed, "attribution_method") == [("unavailable",)]
    assert collect_sorted(ledger.overview, "total_leads") == [(3,)]
    assert collect_sorted(
        compute_monthly_roi(ledger.costed, ledger.outcomes, ledger.tenants), "roi"
    ) == [(-1,)]


def test_reporting_month_is_latest_with_at_least_four_weeks(spark):
    mondays = {2: (2, 9, 16, 23), 3: (2, 9, 16, 23, 30), 4: (6, 13, 20)}
    visits = [
        visit(date(2026, m, day), "Bangor")
        for m, days in mondays.items()
        for day in days
    ]
    fact_df = make_ledger(spark, web_traffic=visits).fact
    assert collect_sorted(get_reporting_months(fact_df)) == [(1, "2026-03", 5, True, 5)]


@pytest.mark.parametrize(
    "whole_words, expected",
    [
        (False, ["maine", "maine", "oregon", "unclassified", "idaho"]),
        (True, ["maine", "oregon", "unclassified", "unclassified", "idaho"]),
    ],
)
def test_market_classification_follows_rule_order_unless_property_overrides(
    spark, whole_words, expected
):
    cities = ["BANGOR", "Medford, OR", "Orlando", "Provo"]
    visits = [visit("2026-03-02", city, sessions=n) for n, city in enumerate(cities)]
    visits.append(visit("2026-03-02", "BANGOR", sessions=9, property="secondary"))
    ledger = make_ledger(
        spark,
        Settings(whole_word_tokens=whole_words),
        web_traffic=visits,
        tenants=[tenant(secondary_market="idaho")],
    )
    assert [
        market for _, market in collect_sorted(ledger.classified, "sessions", "market")
    ] == expected


def test_rule_order_is_preserved_across_compiled_token_limit(spark):
    limit = MAX_COMPILED_TOKENS
    city_token_ids = [
        (0, limit + 2),
        (limit, limit - 1),
        (limit + 1, limit),
        (limit + 2,),
        (limit + 3,),
        (),
    ]
    cities = [
        "".join(f"<Town {token_id}>" for token_id in token_ids)
        for token_ids in city_token_ids
    ]
    visits = [visit("2026-03-02", city, sessions=n) for n, city in enumerate(cities)]
    visits.append(visit("2026-03-02", "<Town 0>", sessions=9, tenant_id=2))
    rules = markets(
        **{f"m{token_id}": [f"<town {token_id}>"] for token_id in range(limit + 3)}
    )
    classified_df = make_ledger(spark, web_traffic=visits, markets=rules).classified
    expected = [
        "m0",
        f"m{limit - 1}",
        f"m{limit}",
        f"m{limit + 2}",
        *["unclassified"] * 3,
    ]
    assert [
        market for _, market in collect_sorted(classified_df, "sessions", "market")
    ] == expected


def test_channels_and_fee_pools_are_configurable(spark):
    settings = Settings.from_dict(
        {
            "channels": [
                {"id": "social", "label": "Social", "groups": ["Organic Social"]},
                {"id": "other", "label": "Other"},
            ],
            "paid_channel": "social",
            "fee_pools": [{"channel": "social", "share": 1.0, "weight": "sessions"}],
        }
    )
    visits = [
        visit("2026-03-02", "Bangor", "Organic Social", 30),
        visit("2026-03-02", "Boise", "Organic Social", 10),
        visit("2026-03-02", "Boise", "Organic Search", 10),
    ]
    costed_df = make_ledger(spark, settings, web_traffic=visits).costed
    expected = [
        ("maine", "social", 750),
        ("idaho", "social", 250),
        ("idaho", "other", 0),
    ]
    assert_rows_equal(costed_df.select("market", "channel", "agency_fee"), expected)


@pytest.mark.parametrize(
    "typo",
    [
        {"paid_channel": "typo"},
        {"gating_producers": ["typo"]},
        {
            "input_checks": [
                {"source": "ads", "name": "cost_non_negative", "severity": "typo"}
            ]
        },
    ],
)
def test_settings_reject_typos_that_would_silently_disable_a_rule(typo):
    with pytest.raises(ValueError, match="typo"):
        Settings.from_dict(typo)


@pytest.mark.parametrize(
    "kind, as_of, exact, start, end",
    [
        ("weekly", "2026-06-08", False, "2026-03-09", "2026-06-07"),
        ("weekly", "2026-06-07", False, "2026-03-02", "2026-05-31"),
        ("monthly", "2026-06-08", False, "2025-03-01", "2026-05-31"),
        ("monthly", "2026-06-08", True, "2025-05-01", "2026-05-31"),
        ("lookback", "2026-06-08", False, "2026-02-28", "2026-06-08"),
    ],
)
def test_date_windows(spark, kind, as_of, exact, start, end):
    tenants_df = make_df(spark, "tenants", [tenant()])
    settings = Settings(exact_month_window=exact)
    window = build_tenant_windows(
        tenants_df, date.fromisoformat(as_of), settings, [kind]
    ).first()
    assert (str(window.window_start), str(window.window_end)) == (start, end)


def test_weekly_fact_is_sorted_with_unique_keys(spark, sample_dir):
    rows = weekly_fact(spark, sample_dir).collect()
    keys = [(row.tenant_id, row.period, row.market, row.channel) for row in rows]
    assert keys == sorted(set(keys))


def test_cost_and_patient_totals_reconcile(spark, sample_dir):
    ledger = Ledger(Tables(spark, sample_dir), reuse=["cells"])
    for row in reconcile_costs(
        ledger.campaign_weeks, ledger.costed, ledger.tenants
    ).collect():
        assert (
            row.undated_cost + row.unclassified_cost + row.fact_spend == row.staged_cost
        )
        assert row.fee_allocated + row.fee_unallocated == pytest.approx(row.fee_due)

    reconciliation_df = reconcile_outcomes(
        ledger.outcomes, ledger.attributed, ledger.tables["markets"]
    )
    matched_df = reconciliation_df.where("finding = 'ok'")
    fact_patients, sheet_patients = zip(
        *collect_sorted(matched_df, "fact_patients", "sheet_patients")
    )
    assert fact_patients == pytest.approx(sheet_patients)
