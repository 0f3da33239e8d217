"""Tests that I/O scales with batch or month size and that the close avoids redundant scans."""

import pytest

from closebook.operators import bloom, skew
from closebook.operators.hierarchy import connected_components
from closebook.plans import close, crm, estimates, revenue, streams
from closebook.plans.definitions import build_query
from closebook.sources import store as stores
from tests.support.compare import assert_same_table, run_sql
from tests.support.metrics import steps_run
from tests.support.tables import add_file, collect_sorted_rows, write_warehouse

N_DEALS = 10_000


@pytest.fixture(autouse=True)
def whole_paths(settings) -> None:
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_opportunity_upsert,
        streams.stream_live_bookings,
        streams.stream_locked_period_alerts,
        streams.stream_daily_stage_moves,
        crm.live_incremental_refresh,
    ],
)
def test_small_incremental_batch_avoids_full_scan(
    spark, as_if_large, store, tmp_path, job
):
    data_dir = write_warehouse(
        tmp_path,
        crm_accounts=[{}],
        crm_opportunities=[
            {"close_date": f"2026-0{5 + n % 2}-10"} for n in range(N_DEALS)
        ],
        crm_opportunity_changes=[{"stage": "Closed Lost"}],
        flash_rows=[{}],
    )
    job(spark, data_dir, output=store.location)
    changed_ids = (1, 5000, 9999, 20_000)
    batch = [
        {"change_id": 1 + n, "opportunity_id": n, "fir_sl": 3} for n in changed_ids
    ]
    add_file(tmp_path, "crm_opportunity_changes", batch)
    with steps_run(spark) as nodes:
        result_df = job(spark, data_dir, output=store.location)
    assert any("outlines" in node.description for node in nodes)
    assert not any("crm_opportunities.parquet" in node.description for node in nodes)
    assert max(node.rows for node in nodes) < N_DEALS / 10
    assert_same_table(result_df, run_sql(build_query(job.__name__), data_dir))


def test_live_facts_shuffles_only_target_month_schedule_rows(
    spark, as_if_large, tmp_path
):
    data_dir = write_warehouse(
        tmp_path,
        crm_accounts=[{}],
        crm_opportunities=[{}] * 50 + [{"close_date": "2025-01-01"}] * 5000,
        crm_nacv=[{"opportunity_id": n, "nacv": 2} for n in range(5000)],
    )
    with steps_run(spark) as nodes:
        assert (
            collect_sorted_rows(crm.live_facts(spark, data_dir), "nacv_usd")
            == [(2,)] * 50
        )
    assert (
        max(node.rows for node in nodes if node.description.startswith("Exchange"))
        <= 50
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 200)
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-500, 500)
    candidates_df = bloom.bloom_semi_join(df, keys_df, "id")
    ((n_matches, n_candidates),) = collect_sorted_rows(
        candidates_df, "count_if(id BETWEEN -500 AND 499)", "count(*)"
    )
    assert n_matches == 1000 and n_candidates < 3000
    assert bloom.bloom_anti_join(df, keys_df, "id").count() == 100_000 - n_candidates


@pytest.mark.parametrize("job", [close.monthly_close, close.dashboard_refresh])
def test_balances_are_scanned_at_most_three_times(spark, data_root, job):
    with steps_run(spark) as nodes:
        job(spark, str(data_root / "sf0.001"))
    assert 0 < sum("arr_balances.parquet" in node.description for node in nodes) <= 3
    assert sum("reported_figures.parquet" in node.description for node in nodes) <= 1


def test_monthly_arr_shuffles_each_balance_at_most_once_with_exact_counts(
    spark, tmp_path
):
    balances = [
        {
            "ucid": f"C{n % 701}" if n % 3 else ("large", None)[n % 33 == 0],
            "balance_date": ("2026-04-30", "2026-05-31")[n % 2],
            "subscription_id": n % 997 if n % 13 else None,
            "product": ("fir", "oak", "elm", "Fir", None)[n % 5],
            "arr": (3, 5, 8, 1, 0, -9, None)[n % 7],
        }
        for n in [*range(3000), *range(200)]
    ]
    data_dir = write_warehouse(tmp_path, arr_balances=balances)
    with steps_run(spark) as nodes:
        result_df = revenue.customer_monthly_arr(spark, data_dir)
    assert_same_table(result_df, run_sql(build_query("customer_monthly_arr"), data_dir))
    total_shuffle_rows = sum(
        node.rows for node in nodes if node.description.startswith("Exchange")
    )
    assert 0 < total_shuffle_rows <= len(balances)


def test_churn_risk_shuffles_do_not_exceed_input_row_count(spark, run):
    balances = [
        {
            "ucid": f"C{n % 50}",
            "balance_date": balance_date,
            "subscription_id": n,
            "arr": 1,
        }
        for balance_date in ("2025-11-30", "2026-05-31")
        for n in range(500)
    ]
    with steps_run(spark) as nodes:
        assert run(estimates.churn_risk, arr_balances=balances).count() == 100
    max_shuffle_rows = max(
        node.rows for node in nodes if node.description.startswith("Exchange")
    )
    assert max_shuffle_rows <= len(balances)


def test_monthly_close_samples_deals_for_account_skew_once(
    spark, as_if_large, run, monkeypatch
):
    sampled_keys = []
    monkeypatch.setattr(
        skew, "hot_key_test", lambda df, keys: sampled_keys.append(keys)
    )
    run(close.monthly_close, flash_rows=[{}], crm_accounts=[{}], crm_opportunities=[{}])
    assert sampled_keys.count(["account_id"]) == 1


def test_connected_components_cleans_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "closebook.sources.scratch._shared_root", lambda _: str(tmp_path)
    )
    result_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_rows(result_df.select("root").distinct()) == [(0,)]
    assert len(list(tmp_path.iterdir())) == 1


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_APPENDS", 3)
    for n in range(7):
        with store.commit() as txn:
            txn.append("log", spark.range(n, n + 1, numPartitions=1))
    assert collect_sorted_rows(store.read("log")) == [(n,) for n in range(7)]
    assert (
        len({file.rpartition("/")[0] for file in store.read("log").inputFiles()}) <= 3
    )
