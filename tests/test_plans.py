"""Check that each plan with reference SQL returns the same rows on the provided, edge-case and empty snapshots."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from querytrail.plans.common import discover_plans, load_reference_sql
from tests.comparing import assert_matches_sql

PLANS = discover_plans()
REFERENCE_SQL = load_reference_sql()
SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InArrow",
    "InPandas",
)


def find_slow_operators(df: DataFrame) -> list[str]:
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in SLOW_OPERATORS if name in physical_plan]


def compare(spark, name: str, data_dir: Path) -> None:
    result = PLANS[name](spark, str(data_dir))
    assert_matches_sql(result, REFERENCE_SQL[name], data_dir)
    assert not find_slow_operators(result)


@pytest.fixture(scope="module")
def comparisons(request, spark, snapshots):
    """Run the selected comparisons concurrently, since a single plan leaves most cores idle on small data."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            compare, spark, case["name"], snapshots[case["snapshot"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("snapshot", ["given", "odd", "empty"])
def test_plan_matches_reference_sql(comparisons, name, snapshot):
    comparisons[name, snapshot].result()


@pytest.mark.parametrize(
    "plan",
    ["filtered_load", "landed_files_load", "stream_failure_alerts", "user_erasure"],
)
def test_intermediate_writes_have_no_slow_operators(
    spark, snapshots, monkeypatch, plan
):
    slow_ops_per_write = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        slow_ops_per_write.append(find_slow_operators(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    PLANS[plan](spark, str(snapshots["odd"]))
    assert len(slow_ops_per_write) > 1 and not any(slow_ops_per_write)
