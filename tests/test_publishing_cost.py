"""Tests for the shuffle, sort and file-move costs of a weekly run that publishes pages."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from leadledger import Ledger, Tables
from tests.builders import ad, markets, tenant, visit, write_tables
from tests.compare import assert_rows_equal, measured_stages, physical_plan


class MoveCountingFileSystem:
    """Local file system proxy that reports a given ``type_name`` and counts move calls."""

    def __init__(self, type_name: str):
        self.type_name, self.moves = type_name, 0

    def __getattr__(self, name: str):
        self.moves += name == "move"
        return getattr(LocalFileSystem(), name)


def make_ledger(session, data_dir, visits: list[dict], *reuse: str) -> Ledger:
    rows = {"web_traffic": visits, "ad_spend": [ad("2026-03-02", "Bend", 5)]}
    data_dir = write_tables(
        data_dir, tenants=[tenant()], markets=markets(bend=["Bend"]), **rows
    )
    return Ledger(Tables(session, data_dir), reuse=reuse)


def test_source_cells_aggregate_traffic_without_shuffling_city_labels(
    outgrown, tmp_path
):
    visits = [visit("2026-03-02", f"Bend {n}") for n in range(2000)]
    ledger = make_ledger(outgrown, tmp_path, visits, "source_cells")
    with measured_stages(outgrown) as stages:
        for aggregated_df in (ledger.source_cells, ledger.source_totals):
            actual_df = aggregated_df.select("source", "row_count", "sessions", "spend")
            assert_rows_equal(
                actual_df, [("ads", 1, 0, 5), ("traffic_main", 2000, 20000, 0)]
            )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 100
    assert sum(stage.inputRecords() for stage in stages) < 2100


def test_ml_model_can_be_applied_after_traffic_aggregation(outgrown, tmp_path):
    ledger = make_ledger(
        outgrown, tmp_path, [visit("2026-03-02", "Bend")], "source_cells"
    )
    assert ledger.source_totals.count() == 2
    features = array_to_vector(array(col("label"))).alias("features")
    training_df = (
        outgrown.range(0, 2, 1, 1)
        .selectExpr("double(id) AS label")
        .select("label", features)
    )
    scored_df = LogisticRegression(maxIter=2).fit(training_df).transform(training_df)
    assert_rows_equal(scored_df.select("label", "prediction"), [(0.0, 0.0), (1.0, 1.0)])


def test_only_reporting_month_of_materialized_fact_is_shuffled(outgrown, tmp_path):
    days = [date(2026, 1, 5) + timedelta(weeks=week) for week in range(14)]
    ledger = make_ledger(
        outgrown, tmp_path, [visit(str(day), "Bend") for day in days], "attributed"
    )
    plan = physical_plan(ledger.reporting)
    assert "Window" not in plan and "SortMergeJoin" not in plan
    months_df = ledger.reporting.select("month", "periods", "complete").distinct()
    assert_rows_equal(months_df, [("2026-03", 5, True)])
