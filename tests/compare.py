"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from leadledger.plans.statements import load_statement
from leadledger.sources.schemas import SCHEMAS_BY_TABLE


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        collect_sorted(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages += map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS_BY_TABLE:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as its reference SQL run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(load_statement(query_name))
        assert df.columns == [column[0] for column in result.description]
        assert_rows_equal(df, result.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            value = math.inf if math.isnan(value) else round(value, 4)
        return (value is not None, value)

    return sorted(
        (tuple(map(strip_timezone, row)) for row in rows),
        key=lambda row: tuple(map(sort_key, row)),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right
