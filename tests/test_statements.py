"""Check each query against its reference SQL and reject plans with unscalable operators."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from leadledger.plans.statements import has_statement
from tests.catalog import QUERIES
from tests.compare import assert_matches_sql, physical_plan

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|CollectLimit"
)


@pytest.fixture(scope="module")
def guarded_writes():
    """Check the plan of every write, since that work does not appear in the query's final plan."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert not UNSCALABLE_OPERATORS.search(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, guarded_writes):
    """Run the selected cases concurrently, since each is too small to use all cores."""

    def check_query(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert not UNSCALABLE_OPERATORS.search(physical_plan(result_df))
        assert_matches_sql(result_df, name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check_query, case["name"], request.getfixturevalue(f"{case['tables']}_dir")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
