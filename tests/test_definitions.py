"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from closebook.cli import discover_queries
from closebook.plans.definitions import list_definitions, build_query
from tests.support.compare import assert_same_table, run_sql
from tests.support.messy import write_messy_warehouse
from tests.support.tables import write_warehouse

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = [name for name in QUERIES if name in list_definitions()]

# Queries that guarantee certain rows for any input, and those that iterate until a stop condition.
EMPTY_INPUT_QUERY_NAMES = [
    "crm_integrity_check",
    "live_incremental_refresh",
    "account_family_bookings",
    "customer_identity_clusters",
    "manager_headcount_rollup",
    "check_arr_total",
    "monthly_close",
    "dashboard_refresh",
]

CASES = [
    *((name, data) for name in DEFINED_QUERY_NAMES for data in ("sample", "messy")),
    *((name, "empty") for name in EMPTY_INPUT_QUERY_NAMES),
]


def compare(spark: SparkSession, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_same_table(result_df, run_sql(build_query(name), data_dir))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    non_utc_spark = spark.newSession()
    non_utc_spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    inputs = {
        "sample": (spark, str(data_root / "sf0.01")),
        "messy": (
            non_utc_spark,
            write_messy_warehouse(tmp_path_factory.mktemp("messy")),
        ),
        "empty": (spark, write_warehouse(tmp_path_factory.mktemp("empty"))),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, *inputs[data], name)
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_result_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
