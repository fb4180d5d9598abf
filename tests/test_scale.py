"""Query plan tests that simulate a large cluster, with auto-broadcast disabled and skewed keys."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from leadledger import Cadence, Ledger, Tables
from leadledger.operators.date_windows import filter_to_window
from leadledger.operators.joins import skew_join
from leadledger.operators.ordering import with_previous_value
from leadledger.operators.quantiles import exact_quantiles
from leadledger.sources import extracts
from tests.builders import NOW, batch, make_df, page, tenant
from tests.catalog import QUERIES
from tests.compare import physical_plan

# Skewed keys must be split on any session, so forceOptimizeSkewedJoin is disabled.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def cluster(spark):
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(name, value)
    return session


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def metric(df, pattern: str, metric_name: str) -> list[int]:
    """Run the query and return the named metric for each executed plan node matching ``pattern``."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    executed_nodes = walk_plan(df._jdf.queryExecution().executedPlan().executedPlan())
    matching_nodes = [
        node for node in executed_nodes if re.search(pattern, node.simpleString(100))
    ]
    return [node.metrics().apply(metric_name).value() for node in matching_nodes]


def test_skew_join_splits_hot_key_between_aggregations_unlike_plain_join(cluster):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 999).alias("key")
    skewed_df = cluster.range(0, 200_000, numPartitions=8).select(
        key, rand(1).alias("x")
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("x").alias("total"))

    def get_max_share_plan(joined_df):
        return final_plan(joined_df.groupBy("key").agg(F.max(col("x") / col("total"))))

    assert "skew=true" in get_max_share_plan(skew_join(skewed_df, totals_df, ["key"]))
    assert "skew=true" not in get_max_share_plan(skewed_df.join(totals_df, "key"))


def test_classification_splits_skewed_city_across_tasks(cluster, sample_dir):
    tables = Tables(cluster, sample_dir)
    skewed_df = cluster.range(0, 300_000, numPartitions=8).select(
        lit(tables["tenants"].first().tenant_id).alias("tenant_id"),
        lit("main").alias("property"),
        lit(date(2026, 3, 2)).alias("date"),
        rand(1).alias("conversions"),
    )
    traffic_df = tables["web_traffic"].unionByName(skewed_df, allowMissingColumns=True)
    ledger = Ledger(tables.replacing(web_traffic=traffic_df))
    assert "skew=true" in final_plan(ledger.classified.groupBy("market").sum("leads"))
    # The fact needs no skew handling because the skewed city's rows are aggregated map-side.
    assert max(metric(ledger.fact, "^Exchange", "shuffleRecordsWritten")) < 100_000


def test_fact_scans_each_table_once_and_shuffles_only_partial_aggregates(
    cluster, sample_dir
):
    fact_df = QUERIES["weekly_fact"](cluster, sample_dir)
    lines = physical_plan(fact_df).splitlines()
    scans = [
        n
        for n, line in enumerate(lines)
        if re.search("Scan.*(city|campaign_name)#", line)
    ]
    last_shuffle = max(
        n for n, line in enumerate(lines[: scans[-1]]) if "Exchange" in line
    )
    assert (
        len(scans) == 2
        and last_shuffle < scans[0]
        and "partial_sum" in lines[last_shuffle + 1]
    )
    assert "Hint" not in fact_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("name", ["classified_traffic", "classified_ads"])
def test_raw_rows_are_classified_map_side(spark, sample_dir, name):
    df = QUERIES[name](spark, sample_dir)
    (scanned_count,) = metric(df, "Scan.*(city|campaign_name)#", "numOutputRows")
    shuffle_counts = metric(df, "^Exchange", "shuffleRecordsWritten")
    broadcast_counts = metric(df, "^BroadcastExchange", "numOutputRows")
    assert max(shuffle_counts + broadcast_counts) < scanned_count / 100


def test_exact_quantiles_avoid_sorting_all_values_in_dense_bucket(cluster):
    dense_df = cluster.range(0, 300_001, numPartitions=4).selectExpr(
        "'hot' key", "100 + id / 1e8 x"
    )
    medians_df = exact_quantiles(dense_df, ["key"], "x", {"median": 0.5})
    assert medians_df.collect()[0]["median"] == 100 + 150_000 / 1e8
    assert max(metric(medians_df, "^HashAggregate", "numOutputRows")) < 3_000


def test_monthly_window_filter_is_pushed_down_to_fact_scans(spark, sample_dir):
    tables = Tables(
        spark, sample_dir, tenants=make_df(spark, "tenants", [tenant(trend_window=1)])
    )
    ledger = Ledger(tables, cadence=Cadence.MONTHLY, window_as_of=date(2026, 6, 8))
    pushed_filters = (
        "GreaterThanOrEqual(date,2026-03-01), LessThanOrEqual(date,2026-05-31)"
    )
    assert physical_plan(ledger.fact).count(pushed_filters) == 2


def test_only_latest_pulls_are_parsed(spark):
    fetch_times = [NOW - timedelta(weeks=weeks) for weeks in range(30)]
    pages = make_df(
        spark,
        "traffic_pages",
        [page(n, fetched_at=ts) for n, ts in enumerate(fetch_times)],
    )
    batches = [batch(n, fetched_at=ts) for n, ts in enumerate(fetch_times)]
    batches = make_df(spark, "campaign_batches", batches)
    tenants = make_df(spark, "tenants", [tenant()])
    for pulls in (
        extracts.get_latest_traffic_pulls(pages),
        extracts.get_latest_ad_pulls(batches, tenants),
    ):
        assert metric(pulls, "Generate.*from_json", "numOutputRows") == [1, 1]


def test_patient_matching_limits_shuffles_and_scans_each_table_at_most_twice(
    cluster, sample_dir
):
    matches_df = QUERIES["patient_lead_match"](cluster, sample_dir)
    assert len(metric(matches_df, "^Exchange", "shuffleRecordsWritten")) <= 5
    assert len(metric(matches_df, "Scan.*intake_at", "numOutputRows")) <= 2
    assert len(metric(matches_df, "Scan.*captured_at", "numOutputRows")) == 1


def test_hot_key_burst_within_one_hour_is_spread_across_tasks(cluster):
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    burst_df = cluster.range(0, 36_000, numPartitions=4).selectExpr(
        "'hot' AS key", "id * 100000 AS instant", "0 AS tiebreak", "id AS value"
    )
    lagged_df = with_previous_value(burst_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    task_counts_df = lagged_df.where("previous = value - 1").groupBy("task").count()
    partition_sizes = [size for _, size in task_counts_df.collect()]
    assert sum(partition_sizes) == 35_999 and max(partition_sizes) < 12_000


@pytest.mark.parametrize("name", ["kpi_levels", "patient_lead_match"])
def test_no_forced_broadcast_of_unbounded_tables(cluster, sample_dir, name):
    assert "Broadcast" not in physical_plan(QUERIES[name](cluster, sample_dir))


def test_kpis_prune_unused_traffic_columns(spark, sample_dir):
    plan = physical_plan(Ledger.open(spark, sample_dir).kpis)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    scanned_columns = {
        name for scan in scans if "city" in scan for name in re.findall(r"(\w+)#", scan)
    }
    assert scanned_columns == {
        "tenant_id",
        "property",
        "date",
        "channel_group",
        "city",
        "conversions",
    }


def test_window_end_filter_is_pushed_down_to_scan(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    filtered_df = filter_to_window(
        tables["ad_spend"], tables["tenants"], "monthly", date(2026, 6, 8)
    )
    assert "LessThanOrEqual(date,2026-05-31)" in physical_plan(filtered_df)
