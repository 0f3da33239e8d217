"""Scalability tests for large, skewed data: task balance, scan pruning and shuffle avoidance."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id

from closebook import session
from closebook.books import Books
from closebook.operators import versions
from closebook.operators.ordering import with_running_aggregates
from closebook.operators.skew import hot_key_test, lookup_join
from closebook.plans import bookings, crm, revenue, streams
from closebook.plans.definitions import build_query
from tests.support.compare import assert_same_table, run_sql
from tests.support.tables import make_df, collect_sorted_rows, write_warehouse


@pytest.fixture
def sample_dir(data_root, settings) -> str:
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return str(data_root / "sf0.001")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df: DataFrame) -> str:
    return " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", get_executed_plan(df))
    )


def get_largest_task_share(df: DataFrame) -> float:
    sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, as_if_large, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    fact_df = spark.range(30_000).selectExpr("id", key_expr)
    dimension_df = spark.range(4500).selectExpr("int(id % 4000) AS key", "id AS value")
    salted_df = lookup_join(fact_df, dimension_df, ["key"], how, spread_by="id")
    unsalted_df = fact_df.join(dimension_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        get_largest_task_share(salted_df)
        < 0.22
        < 0.33
        < get_largest_task_share(unsalted_df)
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert hot_key_test(spark.range(50_000), ["id"]) is None


def test_running_aggregates_match_window_functions_with_less_skew(spark, as_if_large):
    df = spark.range(6000).selectExpr(
        "id", "IF(id % 10 = 0, id % 7, 0) AS key", "nullif(hash(id) % 50, 3) AS value"
    )
    order_by = [desc("value"), "id"]
    result_df = with_running_aggregates(
        df, ["key"], order_by, total=("sum", "value"), peak=("max", "id")
    )
    window = """OVER (PARTITION BY key ORDER BY value DESC, id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    windowed_df = df.selectExpr(
        "*",
        f"coalesce(sum(value) {window}, 0)",
        "sum(value) OVER (PARTITION BY key)",
        f"max(id) {window}",
        "max(id) OVER (PARTITION BY key)",
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(windowed_df)
    assert (
        get_largest_task_share(result_df)
        < 0.5
        < 0.9
        < get_largest_task_share(windowed_df)
    )


def test_deal_history_matches_sql_when_changes_are_skewed(spark, as_if_large, tmp_path):
    changes = [
        {
            "opportunity_id": 1 if n % 4 else n,
            "modified_at": f"2026-06-{n % 3 + 9:02d} 23:{n % 59:02d}:{n % 23:02d}",
            "stage": ("Closed Won", "Closed Lost", "open")[n * n % 7 % 3],
        }
        for n in range(8000)
    ]
    data_dir = write_warehouse(
        tmp_path, crm_opportunities=[{}], crm_opportunity_changes=changes
    )
    assert hot_key_test(
        make_df(spark, "crm_opportunity_changes", changes), [versions.DEAL_KEY]
    )
    for query in (crm.opportunity_version_history, streams.stream_daily_stage_moves):
        assert_same_table(
            query(spark, data_dir), run_sql(build_query(query.__name__), data_dir)
        )


@pytest.mark.parametrize("query", [crm.live_backfill, crm.account_family_bookings])
def test_results_match_sql_without_broadcast_joins(spark, as_if_large, tmp_path, query):
    data_dir = write_warehouse(
        tmp_path,
        crm_accounts=[
            {"parent_account_id": 1 if n % 2 else n // 9} for n in range(4000)
        ],
        crm_opportunities=[
            {"account_id": 2 if n % 3 else n, "currency": "EUR", "fir_sl": n}
            for n in range(4000)
        ],
        fx_rates=[{"rate": 0.8}, {"rate": 3}],
    )
    assert_same_table(
        query(spark, data_dir), run_sql(build_query(query.__name__), data_dir)
    )


def test_balance_aggregation_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    balances = [{"ucid": f"C{n}", "subscription_id": n, "arr": 1} for n in range(5000)]
    books = Books(spark, write_warehouse(tmp_path, arr_balances=balances))
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    size_bytes = session.estimated_bytes(books.balances)
    monkeypatch.setattr(session, "PARTITION_BYTES", size_bytes // n_tasks)
    assert get_largest_task_share(books.monthly_arr) < 2 / n_tasks


def test_unknown_size_falls_back_to_session_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "5"})
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id BIGINT")
    assert session.partitions_for(unknown_size_df) == 5


def test_period_lock_filters_are_pushed_down_to_both_scans(spark, sample_dir):
    filters = get_pushed_filters(bookings.acv_by_geo(spark, sample_dir))
    assert "In(upload_id" in filters and "GreaterThan(close_date,2026-05-31)" in filters


def test_product_report_scans_each_source_once_and_skips_nacv_schedule(
    spark, sample_dir
):
    scanned = re.findall(
        r"/(\w+)\.parquet",
        get_executed_plan(bookings.acv_by_product(spark, sample_dir)),
    )
    assert sorted(scanned) == [
        "crm_accounts",
        "crm_opportunities",
        "flash_rows",
        "fx_rates",
    ]


def test_live_period_filter_is_pushed_down(spark, sample_dir):
    filters = get_pushed_filters(crm.live_facts(spark, sample_dir))
    assert "GreaterThanOrEqual(close_date,2026-06-01)" in filters
    assert "EqualTo(period_number,1)" in filters


def test_flash_facts_need_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(Books(spark, sample_dir).flash_facts)


def test_top_deals_are_limited_before_the_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(bookings.top_deals(spark, sample_dir)),
    )


def test_balance_scan_is_pruned_to_latest_partition(spark, sample_dir, tmp_path):
    balances_df = Books(spark, sample_dir).balances
    balances_df.write.parquet(
        f"{tmp_path}/arr_balances.parquet", partitionBy="balance_date"
    )
    latest_df = revenue.latest_arr_balances(spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2026-05-31", get_executed_plan(latest_df)
    )
    streamed_df = streams.stream_arr_refresh(spark, str(tmp_path))
    assert collect_sorted_rows(streamed_df, "sum(n_rows)") == [(latest_df.count(),)]
