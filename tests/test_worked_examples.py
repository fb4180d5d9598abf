"""Check query edge cases on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from tests.awkward import REFERRAL_TREE_ROWS
from tests.builders import (
    NOW,
    SUMMARY_HEADER,
    ad,
    at_hour,
    intake,
    lead,
    markets,
    page,
    sheet,
    summary,
    tenant,
    visit,
    write_tables,
)
from tests.catalog import QUERIES
from tests.compare import assert_rows_equal

PAID = "Paid Search"

# One week of March data. The weekly fee of 1000 is allocated 600 to paid search and 400 to organic.
MARCH_TABLES = {
    "web_traffic": [
        visit("2026-03-02", "Bend", PAID, 40, 6),
        visit("2026-03-03", "Bend", sessions=50, leads=2),
        visit("2026-03-03", "Bend", "Email", 10, 2),
    ],
    "ad_spend": [
        ad("2026-03-02", "Bend Brand", 1000, 80, impressions=900, conversions=5.0)
    ],
    "monthly_outcomes": summary((2026, 3, "oregon", 1, 10)),
}


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that writes input tables and builds a query runner that drops `tenant_id`."""

    def make_query_runner(**table_rows):
        defaults = {
            "tenants": [tenant()],
            "markets": markets(oregon=["Bend"], idaho=["Boise"]),
        }
        data_dir = write_tables(
            tmp_path_factory.mktemp("given"), **(defaults | table_rows)
        )
        return lambda name: QUERIES[name](spark, data_dir).drop("tenant_id")

    return make_query_runner


def make_referral_intakes(
    hour: float = 0, market: str = "Oregon", start_id: int = 0, **counts: int
) -> list[dict]:
    categories = [category for category, count in counts.items() for _ in range(count)]
    return [
        intake(n, hour, market=market, referral_category=category)
        for n, category in enumerate(categories, start_id)
    ]


def test_fact_profile_reports_counts_and_totals(given):
    run_query = given(
        **MARCH_TABLES
        | {"ad_spend": [*MARCH_TABLES["ad_spend"], ad("2026-01-01", "Boise", 50)]}
    )
    periods = ["2025-12", "2026-03"], ["2026-W01", "2026-W10"]
    assert_rows_equal(
        run_query("fact_profile"), [(4, 2, 3, 2, 1050, 1600.0, 2650.0, 1, *periods)]
    )


def test_funnel_steps_channel_mix_and_patient_trend(given):
    run_query = given(**MARCH_TABLES)
    assert_rows_equal(
        run_query("funnel_steps").where("channel != 'organic'").drop("market"),
        [
            ("other", 1, "sessions", 10, None),
            ("other", 2, "leads", 2, 0.2),
            ("other", 3, "patients", 0, 0),
            ("paid_search", 1, "spend", 1000, None),
            ("paid_search", 2, "clicks", 80, 0.08),
            ("paid_search", 3, "sessions", 40, 0.5),
            ("paid_search", 4, "leads", 6, 0.15),
            ("paid_search", 5, "patients", 0.75, 0.125),
        ],
    )
    assert_rows_equal(
        run_query("channel_mix"),
        [
            ("oregon", "organic", 50, 2, 400, 0.5, 0.2, 0.2),
            ("oregon", "other", 10, 2, 0, 0.1, 0.2, 0),
            ("oregon", "paid_search", 40, 6, 1600, 0.4, 0.6, 0.8),
        ],
    )
    # 0.25 and 0.75 are rounded half to even.
    assert_rows_equal(
        run_query("channel_patient_trend"),
        [
            ("organic", "2026-03", 0.2),
            ("other", "2026-03", 0),
            ("paid_search", "2026-03", 0.8),
        ],
    )


def test_campaign_and_daily_reports_compute_totals_and_unit_costs(given):
    extra_ads = [
        ad("2026-03-04", "bend brand ", 5, 0),
        ad("2026-03-01", "Bend"),
        ad("2026-03-02", ""),
    ]
    run_query = given(
        **MARCH_TABLES | {"ad_spend": MARCH_TABLES["ad_spend"] * 2 + extra_ads}
    )
    assert_rows_equal(
        run_query("campaign_drilldown"),
        [
            ("Bend Brand", "oregon", "brand", 2000, 160, 1800, 10, 12.5, 200),
            ("bend brand ", "oregon", "brand", 5, 0, 0, 0, None, None),
        ],
    )
    assert_rows_equal(
        run_query("daily_performance").drop("market"),
        [
            (date(2026, 3, 1), "paid_search", 0, 0, 100, 10, 0, 10, None),
            (date(2026, 3, 2), "paid_search", 40, 6, 2000, 160, 1800, 12.5, 2000 / 6),
            (date(2026, 3, 3), "organic", 50, 2, 0, 0, 0, None, 0),
            (date(2026, 3, 3), "other", 10, 2, 0, 0, 0, None, 0),
            (date(2026, 3, 4), "paid_search", 0, 0, 5, 0, 0, None, None),
        ],
    )


def test_weekly_trend_truncates_leads_and_rounds_spend_half_to_even(given):
    traffic = [
        visit("2026-03-02", "Bend", leads=7),
        visit("2026-03-08", "Boise", None, leads=0.75),
    ]
    traffic += [visit("2026-03-09", "Bend", leads=0.1)] * 10
    traffic.append(visit("2026-03-23", "Bend", leads=-1.5))
    ads = [ad("2026-03-02", "Bend", "0.125"), ad("2026-03-09", "Bend", "0.135")]
    assert_rows_equal(
        given(web_traffic=traffic, ad_spend=ads)("weekly_spend_leads_trend"),
        [("2026-W10", 0.12, 7), ("2026-W11", 0.14, 1), ("2026-W13", 0, -1)],
    )


def test_cost_per_lead_is_classified_against_benchmark(given):
    traffic = [visit("2026-03-02", city, PAID) for city in ("Bend", "Boise")]
    traffic += [visit("2026-03-02", "Bend"), visit("2026-03-02", "Boise", leads=0)]
    ads = [ad("2026-03-02", "Bend", "66.02"), ad("2026-03-02", "Boise", "66.03")]
    comparison_df = given(web_traffic=traffic, ad_spend=ads)("cpl_vs_benchmark")
    assert_rows_equal(
        comparison_df.where("level = 'market_channel'").drop("level"),
        [
            ("idaho", "organic", None, None, None, "undefined"),
            ("idaho", "paid_search", 66.03, 0.01, 66.03 / 66.02, "above"),
            ("oregon", "organic", 0, -66.02, 0, "below"),
            ("oregon", "paid_search", 66.02, 0, 1, "equal"),
        ],
    )


def test_market_deltas_span_year_boundary_and_are_flagged_only_beyond_thresholds(given):
    weeks = {
        "2025-12-22": (10, 6000),
        "2025-12-29": (8, 2400),
        "2026-01-05": (6, "3600.06"),
    }
    weeks["2026-01-19"] = (1, 100)
    run_query = given(
        tenants=[tenant(fee=0)],
        web_traffic=[
            visit(day, "Bend", leads=leads) for day, (leads, _) in weeks.items()
        ],
        ad_spend=[ad(day, "Bend", cost, clicks=0) for day, (_, cost) in weeks.items()],
        monthly_outcomes=summary((2025, 12, "oregon", 18), (2026, 1, "oregon", 7)),
    )
    assert_rows_equal(
        run_query("market_week_deltas").drop("market"),
        [
            ("2025-W52", 10, 6000, 600, None, None),
            ("2026-W01", 8, 2400, 300, -0.2, -0.5),
            ("2026-W02", 6, 3600.06, 600.01, -0.25, 1),
            ("2026-W04", 1, 100, 100, None, None),
        ],
    )
    assert_rows_equal(
        run_query("exceptions_report"),
        [
            ("2026-W02", "cost_per_patient_high", "oregon", "", 600.01),
            ("2026-W02", "patient_drop", "oregon", "", -0.25),
        ],
    )


def test_weekly_cpc_changes_are_flagged_only_beyond_fifteen_percent(given):
    costs = {
        "Bend Brand": 115,
        "Bend Non-Brand": 85,
        "Boise a": "115.01",
        "Boise b": "84.99",
    }
    ads = [ad("2026-03-02", name, 100) for name in costs]
    ads += [ad("2026-03-09", name, cost) for name, cost in costs.items()]
    run_query = given(ad_spend=[*ads, ad("2026-03-23", "Bend Brand", 500)])
    assert_rows_equal(
        run_query("cpc_heatmap"),
        [
            ("idaho", "2026-W10", None, None, None, 10, None, None),
            ("idaho", "2026-W11", None, None, None, 10, 0, "flat"),
            ("oregon", "2026-W10", 10, None, None, 10, None, None),
            ("oregon", "2026-W11", 11.5, 0.15, "up", 8.5, -0.15, "down"),
            ("oregon", "2026-W13", 50, None, None, None, None, None),
        ],
    )
    assert_rows_equal(
        run_query("exceptions_report"),
        [
            ("2026-W11", "cpc_move", "idaho", "Boise a", 0.1501),
            ("2026-W11", "cpc_move", "idaho", "Boise b", -0.1501),
        ],
    )


def test_lead_event_traffic_counts_only_exact_matches_from_latest_pull(given):
    headers = ["date", "sessionDefaultChannelGroup", "city", "eventName"]
    events = ["lead_event", "lead_event", "Lead_Event", "lead_event ", "page_view"]
    rows = [["20260302", "Direct", "Bend", event, "4", "1.5"] for event in events]
    rows += [["x", *rows[0][1:]], [*rows[0][:2], "Elsewhere", *rows[0][3:]]]
    pages = [page(1, rows, headers), page(2, rows, headers, http_status=500)]
    pages.append(page(3, rows, headers, fetched_at=NOW - timedelta(days=1)))
    assert_rows_equal(
        given(traffic_pages=pages)("lead_event_traffic"),
        [("2026-W10", "oregon", "direct", 2, 8, 3)],
    )


def test_summary_revisions_compare_consecutive_valid_uploads(given):
    uploads = [
        f"{SUMMARY_HEADER}\n2026,1,same,1,2\n2026,1,gone,3,4\n2026,1,blanked,5,6",
        "year,month\n2026,1",
        f"{SUMMARY_HEADER}\n2026,1,same,9,9\n2026,1, SAME,1,2\n2026,1,blanked,5,\n2026,2,new,7,8",
    ]
    assert_rows_equal(
        given(sheet_files=[sheet(*upload) for upload in enumerate(uploads)])(
            "summary_revisions"
        ),
        [
            (2, "2026-01", "blanked", "changed", 5, 5, 6, None),
            (2, "2026-01", "gone", "removed", 3, None, 4, None),
            (2, "2026-02", "new", "added", None, 7, None, 8),
        ],
    )


def test_patient_counts_roll_up_referral_tree_into_sources_and_topline_cards(given):
    intakes = make_referral_intakes(
        1500, map=2, Online=1, phone=1, self_referrals=1, radio=2, ping=1
    )
    run_query = given(
        **MARCH_TABLES, patient_intakes=intakes * 2, referral_tree=REFERRAL_TREE_ROWS
    )
    assert_rows_equal(
        run_query("referral_tree_rollup").drop("month"),
        [
            ("total_new_patients", 7, 2),
            ("self_referrals", 5, 1),
            ("online", 3, 1),
            ("search", 2, 0),
            ("map", 2, 2),
            ("phone", 1, 1),
            ("ping", 1, 1),
            ("pong", 1, 0),
        ],
    )
    levels = [("market", "oregon"), ("overview", "(all)")]
    sources = [("online", 3, 5, 0.6), ("phone", 1, 5, 0.2)]
    assert_rows_equal(
        run_query("self_referral_composition"),
        [("2026-03", *level, *source) for level in levels for source in sources],
    )
    assert_rows_equal(
        run_query("topline_cards"),
        [(*level, "2026-03", 0.75, 1, 0.6, 5 / 8, 2000) for level in levels],
    )


def test_self_referral_source_coverage_passes_at_99_percent(given):
    intakes = make_referral_intakes(0, "a", 0, online=99, self_referrals=1)
    intakes += make_referral_intakes(
        0, "b", 100, phone=98, self_referrals=1
    ) + make_referral_intakes(0, "c", 200, radio=1)
    trend_df = given(patient_intakes=intakes, referral_tree=REFERRAL_TREE_ROWS)(
        "self_referral_share_trend"
    )
    assert_rows_equal(
        trend_df.drop("month", "level"),
        [
            ("(all)", 200, 199, 99, 99 / 199, 0.995, 197 / 199, False),
            ("a", 100, 100, 99, 0.99, 1, 0.99, True),
            ("b", 99, 99, 0, 0, 1, 98 / 99, False),
            ("c", 1, 0, 0, None, 0, None, True),
        ],
    )


def test_attribution_is_direct_for_matched_patients_with_proportional_fallback(given):
    leads = [
        lead(1, 0, click_id="a", channel_group="Direct", campaign_name="Earlier"),
        lead(2, 5, click_id="a", channel_group=PAID, campaign_name="Bend Brand"),
        lead(3, 1500, click_id="b", channel_group="Email", campaign_name="Mail"),
        lead(4, 1501, click_id="c", channel_group=PAID, campaign_name="Too late"),
    ]
    intakes = [
        intake(n, 1500, market="Oregon", click_id=click_id)
        for n, click_id in enumerate("aabc")
    ]
    table_rows = MARCH_TABLES | {
        "monthly_outcomes": summary((2026, 3, "oregon", 9), (2026, 3, "idaho", 4))
    }
    table_rows["web_traffic"] = [
        *MARCH_TABLES["web_traffic"],
        visit("2026-03-02", "Boise"),
    ]
    table_rows["ad_spend"] = [
        *MARCH_TABLES["ad_spend"],
        ad(None, "Idle", 7),
        ad(None, "", 9),
    ]
    run_query = given(**table_rows, lead_captures=leads, patient_intakes=intakes * 2)
    assert_rows_equal(
        run_query("direct_attribution"),
        [
            ("2026-03", "idaho", "organic", "proportional_from_online_leads", 4),
            ("2026-03", "oregon", "other", "direct_from_key_events", 1),
            ("2026-03", "oregon", "paid_search", "direct_from_key_events", 2),
        ],
    )
    assert_rows_equal(
        run_query("campaign_patient_cost"),
        [
            ("Bend Brand", 1000, 80, 5, 2, 500),
            ("Idle", 7, 10, 0, 0, None),
            ("Mail", 0, 0, 0, 1, 0),
        ],
    )


def test_new_contacts_use_week_and_utm_tags_of_first_lead(given):
    leads = [
        lead(2, 95, email_key="a", utm_source="later id"),
        lead(1, 95, email_key="a", utm_source=" Seek", utm_medium="CPC"),
        *[lead(3, 0, email_key="A", utm_source="seek", utm_medium="cpc")] * 2,
        lead(4, 96, email_key="b", utm_source=""),
        lead(5, 0, email_key=""),
    ]
    assert_rows_equal(
        given(lead_captures=leads)("new_contacts_by_utm"),
        [
            (date(2025, 12, 29), "seek", "cpc", 2, 1),
            (date(2026, 1, 5), *["(not set)"] * 2, 1, 0),
        ],
    )


def test_qualification_time_percentiles_are_interpolated(given):
    leads = [
        lead(n, 10, qualified_at=at_hour(10 + hours))
        for n, hours in enumerate([0, 2, 4, 14, -1])
    ]
    leads += [leads[3], lead(8, 10, channel_group="Referral")]
    assert_rows_equal(
        given(lead_captures=leads)("lead_qualification_timing"),
        [("2026-01", "direct", 1, 0, None, None), ("2026-01", "other", 5, 4, 3, 11.0)],
    )


def test_frequent_sources_have_at_least_half_a_percent_of_channel_sessions(given):
    sessions = [
        (1, "big", 992),
        (1, "edge", 2),
        (2, "edge", 3),
        (1, "Edge", 3),
        (1, "big", -50),
    ]
    sessions += [(1, "", 400), (1, None, 400)]
    traffic = [
        visit(None, "", "Direct", count, source=source, tenant_id=tenant_id)
        for tenant_id, source, count in sessions
    ]
    assert_rows_equal(
        given(web_traffic=traffic)("approx_frequent_sources"),
        [("direct", "big", 992, 1000), ("direct", "edge", 5, 1000)],
    )


def test_spend_response_fits_square_root_curve_and_requires_eight_weeks(given):
    weeks = [(date(2026, 1, 5) + timedelta(weeks=n), n + 1) for n in range(8)]
    city_weeks = [("Bend", *week) for week in weeks] + [
        ("Boise", *week) for week in weeks[:7]
    ]
    run_query = given(
        web_traffic=[
            visit(day, city, PAID, leads=3 * sqrt_spend)
            for city, day, sqrt_spend in city_weeks
        ],
        ad_spend=[ad(day, city, sqrt_spend**2) for city, day, sqrt_spend in city_weeks],
    )
    assert_rows_equal(
        run_query("spend_response_curves"),
        [("oregon", 8, 0.5, math.log(3), 25.5, 3 * math.sqrt(25.5))],
    )
