"""Tests for report rules not covered by order-insensitive comparisons of default output."""

from bisect import bisect_left, bisect_right
from datetime import date

from closebook.catalog import PRODUCTS
from closebook.operators import flash, reports, sampling
from closebook.periods import month_start
from closebook.plans import bookings
from tests.support.tables import (
    make_df,
    collect_rows,
    collect_sorted_rows,
    write_warehouse,
)


def make_facts_df(spark, rows):
    return reports.with_period(flash.flash_facts(make_df(spark, "flash_rows", rows)))


def test_geo_reports_are_ordered_and_can_include_pending_deals(spark):
    rows = [
        {"geo": "X", "uoid": "a", "total_acv_usd": 10, "new_vs_existing": "New"},
        {"geo": "X", "uoid": "a", "total_acv_usd": 20, "new_vs_existing": "Existing"},
        {"geo": "X", "total_acv_usd": 5},
        {"geo": None, "uoid": "b", "total_acv_usd": 7, "new_vs_existing": "New"},
        {"geo": "Z", "eom": "2026-04-30", "total_acv_usd": 1},
        {
            "geo": "A",
            "stage": "6 - Closed/Pending",
            "total_acv_usd": 2,
            "new_vs_existing": "New",
        },
    ]
    facts = make_facts_df(spark, rows)
    assert collect_rows(reports.acv_by_geo(facts)) == [
        ("2026-04-01", "Z", 1, 0, 0),
        ("2026-05-01", "X", 35, 0, 2),
    ]
    with_pending = reports.acv_by_geo(facts, include_pending=True)
    assert collect_rows(with_pending, "geo") == [("Z",), ("A",), ("X",)]
    by_new_existing = reports.acv_by_new_existing(facts, include_pending=True).drop(
        "period"
    )
    assert collect_rows(by_new_existing) == [
        ("A", "New", 2),
        ("X", "Existing", 20),
        ("X", "New", 10),
    ]


def test_product_ranking_drops_zero_totals_keeps_negatives_and_breaks_ties_by_name(
    spark,
):
    row = {"olive_sl": 10, "elm_cpi": 10, "fir_cpi": -4, "ivy_sl": 1, "ivy_cpi": -1}
    by_product = reports.acv_by_product(
        make_facts_df(spark, [row | {"support_acv": 99}])
    )
    assert collect_rows(by_product, "product") == [
        (product,) for product in sorted(PRODUCTS)
    ]
    ranking = collect_rows(
        reports.product_ranking(by_product), "rank_no", "product", "total"
    )
    assert ranking == [(1, "elm", 10), (2, "olive", 10), (3, "fir", -4)]


def test_monetary_unit_sampling_uses_inclusive_upper_bounds(spark, as_if_large):
    amounts = [1, 1, 1, -9, 0.5, 46.5]
    facts = make_facts_df(spark, [{"total_acv_usd": amount} for amount in amounts])
    sample = sampling.monetary_unit_sample(facts)
    assert collect_sorted_rows(sample, "row_no", "hits") == [(1, 1), (3, 1), (6, 23)]


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, tmp_path
):
    amounts = sorted(round((n * 7919 % 20011) ** 1.5 - 500, 6) for n in range(20_000))
    rows = [{"total_acv_usd": amount} for amount in amounts] + [
        {"geo": "X", "total_acv_usd": 3}
    ]
    result = bookings.approx_deal_size_quantiles(
        spark, write_warehouse(tmp_path, flash_rows=rows)
    )
    (_, _, n_rows, *estimates), single_deal_stats = collect_sorted_rows(result)
    assert n_rows == len(amounts) and single_deal_stats == (
        "2026-04-01",
        "X",
        1,
        3,
        3,
        3,
        3,
    )
    for quantile, estimate in zip(sampling.QUANTILES.values(), estimates, strict=True):
        assert estimate in amounts
        assert bisect_left(amounts, estimate) / n_rows <= quantile + 0.01
        assert bisect_right(amounts, estimate) / n_rows >= quantile - 0.01


def test_customer_sketches_merge_over_trailing_twelve_calendar_months(
    spark, store, tmp_path
):
    buyers = {n: range(n * 2000, n * 2000 + 5000) for n in (0, 1, 11, 12, 14)}
    rows = [
        {"eom": month_start(date(2025, 1, 1), month), "ucid": customer}
        for month, customers in buyers.items()
        for customer in (*customers, customers[0], "")
    ]
    data_dir = write_warehouse(tmp_path, flash_rows=rows)
    result = bookings.approx_buying_customers(spark, data_dir, output=store.location)
    for month, (_, _, n_rows, monthly_estimate, ttm_estimate) in zip(
        buyers, collect_sorted_rows(result), strict=True
    ):
        ttm_exact = len(
            {customer for m in buyers if 0 <= month - m < 12 for customer in buyers[m]}
        )
        assert (
            n_rows == 5001
            and abs(monthly_estimate / 5000 - 1) < 0.05
            and abs(ttm_estimate / ttm_exact - 1) < 0.05
        )
    assert store.read("customer_sketches").count() == len(buyers)
