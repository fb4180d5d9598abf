"""Tests for models and sketches, validated against exact computation or held-out data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from leadledger import Ledger, Tables
from leadledger.models.forecast import forecast_leads, nowcast_patients
from leadledger.models.scoring import label_conversions, score_leads
from leadledger.operators.contacts import estimate_unique_contacts
from leadledger.operators.outcomes import reported_patients
from leadledger.plans.estimates import queries
from leadledger.plans.statements import expand_includes, has_statement
from tests.catalog import QUERIES
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted

CHANNELS = ["paid_search", "organic", "direct", "other"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ledger(spark, sample_dir) -> Ledger:
    return Ledger(Tables(spark, sample_dir), reuse=["cells"])


def sql(data_dir: str, query: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(expand_includes(query)).df()


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def conversion_probability(
    journeys: list[list[str]], removed_channel: str | None = None
) -> float:
    """Return the Markov chain's probability of reaching 'won'; the removed channel is absorbing."""
    states = ["start", *CHANNELS, "won", "lost"]
    transition_counts = np.zeros((len(states), len(states)))
    for journey in journeys:
        for src, dst in zip(journey, journey[1:]):
            transition_counts[states.index(src), states.index(dst)] += (
                src != removed_channel
            )
    transition_probs = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )
    return np.linalg.inv(np.eye(len(states)) - transition_probs)[0, states.index("won")]


def test_markov_credit_matches_channel_removal_effects(spark, folder):
    paths = sql(
        folder,
        """SELECT tenant_id,
            list({{group_channel: channel_group}} ORDER BY captured_at, lead_id) AS channels,
            bool_or(lead_id IN (SELECT lead_id FROM {{patient_lead_match}} WHERE lead_id NOT NULL))
        FROM (SELECT DISTINCT * FROM lead_captures WHERE email_key <> '')
        GROUP BY tenant_id, email_key""",
    )
    journeys_by_tenant = defaultdict(list)
    for tenant_id, channels, won in paths.itertuples(index=False):
        journeys_by_tenant[tenant_id].append(
            ["start", *channels, "won" if won else "lost"]
        )

    expected = []
    for tenant_id, journeys in journeys_by_tenant.items():
        journey_counts = {
            c: n for c in CHANNELS if (n := sum(c in journey for journey in journeys))
        }
        won = sum("won" in journey for journey in journeys)
        effects = {
            c: won
            and 1
            - conversion_probability(journeys, c) / conversion_probability(journeys)
            for c in journey_counts
        }
        for channel, effect in effects.items():
            credit = won and won * effect / sum(effects.values())
            expected.append(
                (tenant_id, channel, journey_counts[channel], effect, credit)
            )
    assert_rows_equal(queries.markov_channel_credit(spark, folder), expected)


def test_channel_yields_match_reference_ridge_regression(spark, folder):
    months = sql(
        folder,
        """SELECT tenant_id, new_patients,
            sum(leads * (channel = 'paid_search')::INT) AS paid,
            sum(leads * (channel = 'organic')::INT) AS organic,
            sum(leads * (channel = 'direct')::INT) AS direct
        FROM {{weekly_fact}} JOIN {{market_patient_trend}} USING (tenant_id, market, month)
        GROUP BY tenant_id, market, month, new_patients""",
    )
    expected = []
    for tenant_id, rows in months.groupby("tenant_id"):
        if len(rows) >= 6:
            x = rows[["paid", "organic", "direct"]].to_numpy()
            y = rows.new_patients.to_numpy()
            coefs = np.linalg.lstsq(
                np.vstack([x, np.eye(3)]), np.append(y, np.zeros(3))
            )[0]
            expected.append(
                (tenant_id, len(rows), *coefs, np.sqrt(np.mean((y - x @ coefs) ** 2)))
            )
    assert expected
    assert_rows_equal(queries.channel_yield_regression(spark, folder), expected)


def test_unique_contacts_are_within_tolerance_at_every_cube_level(spark, folder):
    exact = sql(
        folder,
        """SELECT tenant_id, coalesce(m, '(all)'), coalesce(c, '(all)'), count(DISTINCT email_key)
        FROM (
            SELECT *, strftime(captured_at, '%Y-%m') AS m, {{group_channel: channel_group}} AS c
            FROM lead_captures WHERE email_key <> ''
        )
        GROUP BY tenant_id, CUBE (m, c)""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted(queries.approx_unique_contacts(spark, folder))
    }
    expected = {row[:3]: row[3] for row in exact.itertuples(index=False)}
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_unique_contacts_are_within_tolerance_for_large_tenant(spark):
    leads_df = spark.range(400_000).select(
        lit(1).alias("tenant_id"),
        (col("id") % 100_000).cast("string").alias("email_key"),
        timestamp_seconds(col("id") * 10).alias("captured_at"),
        lit("Direct").alias("channel_group"),
    )
    total = (
        estimate_unique_contacts(leads_df)
        .where("month = '(all)' and channel = '(all)'")
        .first()
    )
    assert total.contacts == pytest.approx(100_000, rel=0.03)


def test_cpc_percentiles_are_within_one_percent_rank_error(spark, folder):
    exact = sql(
        folder,
        """SELECT strftime(date, '%Y-%m'), {{name_type: campaign_name}},
            list_sort(list(cost::DOUBLE / clicks))
        FROM ad_spend WHERE date NOT NULL AND clicks > 0 AND cost >= 0
        GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted(queries.approx_cpc_benchmarks(spark, folder))
    for row, (month, campaign_type, cpcs) in zip(
        actual, exact.itertuples(index=False), strict=True
    ):
        assert row[:3] == (month, campaign_type, len(cpcs))
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75, 0.95), strict=True):
            min_rank = len(cpcs) * (quantile - 0.01)
            max_rank = len(cpcs) * (quantile + 0.01)
            low, high = np.clip(
                [np.floor(min_rank), np.ceil(max_rank)], 1, len(cpcs)
            ).astype(int)
            assert cpcs[low - 1] <= estimate <= cpcs[high - 1]


def scored_leads(spark, data_dir: str) -> pd.DataFrame:
    ground_truth = sql(
        data_dir,
        """SELECT DISTINCT lead_id, captured_at < '2026-05-09' AS settled, EXISTS (
            FROM patient_intakes AS i
            WHERE i.tenant_id = l.tenant_id AND i.click_id = l.click_id
                AND {{hours: captured_at; intake_at}} BETWEEN 0 AND 720
        ) AS truth
        FROM lead_captures AS l WHERE click_id <> '' AND captured_at >= '2026-03-01'""",
    )
    scores = queries.lead_conversion_scores(spark, data_dir).toPandas()
    return ground_truth.merge(scores, how="outer", validate="one_to_one")


def test_all_leads_after_cutoff_are_labelled_and_scored(spark, awkward_dir):
    leads = scored_leads(spark, awkward_dir)
    assert (leads.converted == leads.truth).all() and leads.score.between(0, 1).all()


def test_scores_meet_auc_and_calibration_targets_on_held_out_leads(spark, sample_dir):
    leads = scored_leads(spark, sample_dir).query("settled")
    positives = leads.score[leads.truth].to_numpy()
    negatives = leads.score[~leads.truth].to_numpy()
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= 0.62
    assert leads.score.mean() == pytest.approx(leads.truth.mean(), abs=0.04)


def test_scores_have_no_label_leakage(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    cutoff = date(2026, 3, 1)
    labelled_df = label_conversions(tables["lead_captures"], tables["patient_intakes"])
    is_scored = expr("captured_at >= timestamp '2026-03-01 00:00:00Z'")
    flipped_df = labelled_df.withColumn("converted", col("converted") != is_scored)
    original_scores, flipped_scores = (
        dict(collect_sorted(score_leads(leads_df, cutoff), "lead_id", "score"))
        for leads_df in (labelled_df, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


def test_forecast_beats_naive_last_week_baseline(spark, sample_dir):
    last_week = sql(
        sample_dir,
        """SELECT tenant_id, market, sum(leads * (period_start = '2026-05-04')::INT) AS repeated
        FROM {{weekly_fact}} WHERE period_start < '2026-05-11' GROUP BY ALL""",
    )
    weeks = (
        queries.weekly_lead_forecast(spark, sample_dir)
        .toPandas()
        .merge(last_week, how="outer")
    )
    assert len(weeks) == 4 * len(last_week) and (weeks.forecast_leads >= 0).all()
    errors = (
        weeks[["forecast_leads", "repeated"]]
        .sub(weeks.actual_leads, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_leads <= 0.9 * errors.repeated


def test_forecast_has_no_lookahead_and_reports_actuals(ledger):
    cutoff = date(2026, 5, 11)
    join_keys = ["tenant_id", "market", "period_start"]
    forecast_df = forecast_leads(ledger.fact, cutoff)
    history_only_df = forecast_leads(
        ledger.fact.where(col("period_start") < cutoff), cutoff
    )
    assert_rows_equal(
        forecast_df.drop("actual_leads"), history_only_df.drop("actual_leads")
    )

    weekly_leads_df = ledger.fact.groupBy(*join_keys).agg(F.sum("leads").alias("leads"))
    joined_df = forecast_df.join(weekly_leads_df, join_keys, "left")
    assert joined_df.where("actual_leads != coalesce(leads, 0)").isEmpty()
    week_starts = {cutoff + timedelta(weeks=n) for n in range(4)}
    assert {
        day for (day,) in collect_sorted(forecast_df, "period_start")
    } == week_starts


def test_nowcast_beats_naive_last_month_baseline(spark, sample_dir):
    april = sql(sample_dir, "FROM {{market_patient_trend}} WHERE month = '2026-04'")
    nowcast = queries.patient_nowcast(spark, sample_dir).toPandas()
    active_markets_sql = (
        "SELECT DISTINCT tenant_id, market FROM {{weekly_fact}} WHERE month = '2026-05'"
    )
    assert (
        len(nowcast) == len(sql(sample_dir, active_markets_sql))
        and (nowcast.estimated_patients >= 0).all()
    )

    with_actuals = nowcast.dropna().merge(april, how="left").fillna({"new_patients": 0})
    errors = with_actuals[["estimated_patients", "new_patients"]].sub(
        with_actuals.reported_patients, axis=0
    )
    assert (
        errors.estimated_patients.abs().sum() <= 0.8 * errors.new_patients.abs().sum()
    )


def test_nowcast_ignores_target_month_summary(ledger):
    reported_df = reported_patients(ledger.outcomes)
    full_df, history_only_df = (
        nowcast_patients(ledger.fact, summary_df, "2026-05").drop("reported_patients")
        for summary_df in (reported_df, reported_df.where("month < '2026-05'"))
    )
    assert_rows_equal(full_df, history_only_df)
