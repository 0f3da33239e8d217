"""Evaluate models on holdout data and check that it does not leak into training."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from closebook.books import Books
from closebook.catalog import PRODUCTS
from closebook.models import anomalies, classifier, forecast, outcomes
from closebook.periods import RUN_DATE, month_start
from closebook.plans import estimates
from tests.support.tables import collect_rows, collect_sorted_rows, write_warehouse

NEW_YEAR, MAY = date(2026, 1, 1), date(2026, 5, 1)


@pytest.fixture
def small(spark, data_root) -> Books:
    return Books(spark, str(data_root / "sf0.01"))


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_roc_auc_counts_ties_as_half(spark):
    cases = "(true, 0.9), (true, 0.5), (false, 0.5), (false, 0.1), (false, 0.7)"
    scored = spark.sql(
        f"SELECT *, 'test' AS split FROM VALUES {cases} AS t(won, probability)"
    )
    assert classifier.evaluate_holdout(scored, "won").first().area_under_roc == 4.5 / 6


def test_win_probability_meets_holdout_auc_and_calibration_thresholds(
    spark, store, large_dir
):
    scored = estimates.win_probability(spark, large_dir, output=store.location)
    metrics = store.read("win_probability_quality").first()
    assert metrics.area_under_roc >= 0.70
    assert abs(metrics.mean_probability - metrics.base_rate) <= 0.06
    assert scored.where("(probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_holdout_labels_do_not_leak_into_win_probability(small):
    deals = small.crm.deals
    accounts = small.crm.accounts
    relabelled = deals.withColumn(
        "stage", expr("IF(year(close_date) = 2026, 'Closed Lost', stage)")
    )
    before, after = (
        collect_sorted_rows(
            outcomes.win_probability(df, accounts, NEW_YEAR),
            "opportunity_id",
            "probability",
        )
        for df in (deals, relabelled)
    )
    assert before == after


@pytest.mark.parametrize(
    ("close_date", "expected"), [("2026-02-01", 0.5), ("2025-02-01", 1.0)]
)
def test_scoring_handles_empty_or_single_class_training_set(
    spark, tmp_path, close_date, expected
):
    spark.range(1).observe(Observation(), count("*")).collect()
    deals = [
        {"close_date": close_date},
        {"stage": None, "account_id": None, "currency": None},
    ]
    scored = estimates.win_probability(
        spark, write_warehouse(tmp_path, crm_opportunities=deals)
    )
    assert collect_rows(scored, "probability") == [(expected,)] * 2


def test_churn_risk_meets_holdout_auc_threshold(spark, store, large_dir):
    scored = estimates.churn_risk(spark, large_dir, output=store.location)
    assert store.read("churn_risk_quality").first().area_under_roc >= 0.68
    split_checks = scored.selectExpr(
        "period", "split", "churned IS NULL", "probability BETWEEN 0 AND 1"
    )
    assert collect_sorted_rows(split_checks.distinct()) == [
        ("2025-11-01", "test", False, True),
        ("2026-05-01", "score", True, True),
    ]


def test_future_balances_do_not_leak_into_holdout_churn_risk(small):
    before, after = (
        outcomes.churn_risk(monthly_arr, small.crm.accounts, MAY).where(
            "split = 'test'"
        )
        for monthly_arr in (
            small.monthly_arr,
            small.monthly_arr.where("period <= '2025-11-01'"),
        )
    )
    assert collect_sorted_rows(before, "ucid", "probability") == collect_sorted_rows(
        after, "ucid", "probability"
    )


def test_churn_is_labelled_exactly_six_months_ahead_even_without_account_or_history(
    spark, tmp_path
):
    histories = {
        "gone": {"2025-05-31": 9, "2025-11-30": 4, "2026-04-30": 4},
        "credited": {"2025-11-30": 5, "2026-05-31": -5},
        "paused": {"2025-04-30": 1, "2025-11-30": 5, "2026-05-31": 5},
        "new": {"2026-05-31": 1},
        None: {"2025-11-30": 5},
    }
    balances = [
        {"ucid": ucid, "balance_date": day, "arr": amount}
        for ucid, history in histories.items()
        for day, amount in history.items()
    ]
    scored = estimates.churn_risk(
        spark, write_warehouse(tmp_path, arr_balances=balances)
    )
    assert collect_sorted_rows(
        scored.where("probability BETWEEN 0 AND 1"), "split", "ucid", "churned"
    ) == [
        ("score", "new", None),
        ("score", "paused", None),
        ("test", "credited", True),
        ("test", "gone", True),
        ("test", "paused", False),
    ]


def test_forecast_outperforms_mean_baseline(spark, store, large_dir):
    forecasts = estimates.bookings_forecast(spark, large_dir, output=store.location)
    metrics = store.read("bookings_forecast_error").first()
    assert (
        metrics.absolute_error < metrics.flat_guess_error
        and metrics.share_in_range >= 0.6
    )
    assert forecasts.where(
        "(forecast_usd BETWEEN lower_usd AND upper_usd) IS NOT TRUE"
    ).isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_forecast_outperforms_mean_baseline_on_long_noisy_history(spark, seed):
    rng = np.random.default_rng(seed)
    months = np.arange(-30, 5)
    geos = ["a", "b", "c", "d", "e"]
    volume = 1.015**months * np.where(months % 3 == 2, 1.6, 1)
    booking_months = rng.choice(months, 70_000, p=volume / volume.sum())
    assert (booking_months < 0).sum() >= 50_000
    facts = pd.DataFrame(
        {
            "period": [
                month_start(NEW_YEAR, month) for month in booking_months.tolist()
            ],
            "geo": rng.choice(
                geos, len(booking_months), p=[0.45, 0.3, 0.15, 0.07, 0.03]
            ),
            "total_acv_usd": rng.lognormal(9, 1.5, len(booking_months)),
        }
    )
    by_geo = facts.groupby(["geo", "period"], as_index=False).sum()
    holdout = (
        forecast.bookings_forecast(spark.createDataFrame(by_geo), RUN_DATE)
        .toPandas()
        .dropna()
    )
    baseline = holdout.geo.map(
        facts[booking_months < 0].groupby("geo").total_acv_usd.sum() / 30
    )
    actual = holdout.actual_usd.astype(float)
    assert len(holdout) == 25
    assert (holdout.forecast_usd - actual).abs().sum() < 0.7 * (
        baseline - actual
    ).abs().sum()


def test_forecast_fits_only_training_history_and_skips_short_series(spark):
    def compute_seasonal_acv(t: int) -> float:
        return ((100 + t) * (1.5 if t % 3 == 2 else 1.0)) ** 2

    rows = [
        *(("steady", t, compute_seasonal_acv(t)) for t in range(-30, 0) if t != -17),
        ("steady", 1, 1e9),
        *(("nothing", t, 0.0) for t in range(-24, 0)),
        *(("young", t, 5.0) for t in range(-23, 5)),
    ]
    dated_rows = [(geo, month_start(NEW_YEAR, t), usd) for geo, t, usd in rows]
    by_geo = spark.createDataFrame(
        dated_rows, "geo STRING, period DATE, total_acv_usd DOUBLE"
    )
    forecasts = collect_sorted_rows(forecast.bookings_forecast(by_geo, RUN_DATE))
    assert [row[2] for row in forecasts] == pytest.approx(
        [0] * 12 + [*map(compute_seasonal_acv, range(12))], 0.01
    )
    assert [row[5] for row in forecasts[12:]] == [0, 1e9, 0, 0, 0] + [None] * 7


def test_product_mix_segments_meet_explained_variance_threshold(
    spark, store, data_root
):
    data_dir = str(data_root / "sf0.01")
    customers = estimates.customer_mix_segments(
        spark, data_dir, output=store.location
    ).toPandas()
    mixes = np.stack(customers.mix)
    segment_ids, sizes, centroids = zip(
        *collect_sorted_rows(store.read("segment_profiles"))
    )
    assert segment_ids == (0, 1, 2, 3) and sum(sizes) == len(customers)
    assert np.allclose(mixes.sum(axis=1), 1)
    within_cluster_sse = (
        (mixes - np.array(centroids)[customers.segment_no]) ** 2
    ).sum()
    assert within_cluster_sse <= 0.8 * ((mixes - mixes.mean(axis=0)) ** 2).sum()


def test_identical_mixes_share_segment_and_refunds_count_as_zero(spark, tmp_path):
    rows = [
        {"ucid": "a", "alder_sl": 1, "birch_cpi": 3, "cedar_sl": -9},
        {"ucid": "b", "alder_sl": 10, "birch_sl": 30},
        {"ucid": "c", "alder_sl": -1},
    ]
    result = estimates.customer_mix_segments(
        spark, write_warehouse(tmp_path, flash_rows=rows)
    )
    first, second = collect_rows(result, "mix", "segment_no")
    assert first == second and first[0][:3] == [0.25, 0.75, 0]


def test_recommendations_outperform_popularity_baseline(spark, store, large_dir):
    estimates.next_product_recommendations(spark, large_dir, output=store.location)
    metrics = store.read("recommendation_hit_rates").first()
    assert metrics.n_customers >= 500 and metrics.hit_rate > metrics.most_owned_hit_rate


def test_recommendations_exclude_owned_products_and_rank_co_purchases_first(
    spark, tmp_path
):
    def make_purchase(ucid: str, *products: str, eom: str = "2025-12-31") -> dict:
        return {"ucid": ucid, "eom": eom} | {f"{product}_sl": 1 for product in products}

    rows = [
        *(make_purchase(f"pair{n}", "fir", "olive") for n in range(30)),
        *(make_purchase(f"crowd{n}", "alder") for n in range(60)),
        make_purchase("new", "fir"),
        make_purchase("new", "olive", eom="2026-01-31"),
        make_purchase("late", "fir", eom="2026-01-31"),
        make_purchase("nearly", *PRODUCTS[1:]),
        make_purchase("full", *PRODUCTS),
    ]
    data_dir = write_warehouse(tmp_path, flash_rows=rows)
    recommendations = estimates.next_product_recommendations(spark, data_dir)
    ranks, products, scores = zip(
        *collect_sorted_rows(recommendations.where("ucid = 'new'").drop("ucid"))
    )
    assert ranks == (1, 2, 3) and products[0] == "olive" and "fir" not in products
    assert list(scores) == sorted(scores, reverse=True)
    edge_cases = recommendations.where("ucid IN ('late', 'nearly', 'full')")
    assert collect_rows(edge_cases, "ucid", "product") == [("nearly", PRODUCTS[0])]


def test_injected_outliers_rank_among_top_anomalies(small):
    clean_facts = small.flash_facts.where(
        "upload_id = 9 AND total_acv_usd BETWEEN 1000 AND 100000"
    )
    is_outlier = "row_no % 50 = 0"
    with_outliers = clean_facts.withColumn(
        "total_acv_usd", expr(f"total_acv_usd * IF({is_outlier}, 1e3, 1)")
    )
    facts = small.flash_facts.where("upload_id < 9").unionByName(with_outliers)
    top_anomalies = anomalies.top_anomalies(anomalies.anomaly_scores(facts), 10)
    n_detected = top_anomalies.where(f"upload_id = 9 AND {is_outlier}").count()
    assert n_detected == clean_facts.where(is_outlier).count() > 0


def test_reports_top_anomalies_per_upload_with_reason(spark, tmp_path):
    normal_row = {"alder_sl": 500, "total_acv_usd": 500, "nacv_usd": 500}
    rows = [normal_row] * 30 + [
        normal_row | {"alder_sl": 5},
        normal_row | {"upload_id": 2, "geo": "#REF!"},
    ]
    top_anomalies = estimates.flash_row_anomalies(
        spark, write_warehouse(tmp_path, flash_rows=rows), count=1
    )
    assert collect_sorted_rows(top_anomalies, "row_no", "reason") == [
        (31, "total_against_cells"),
        (32, "geo_label"),
    ]
