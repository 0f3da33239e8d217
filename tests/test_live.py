"""Tests for transforming CRM deals into facts, using hand-computed expected values."""

from datetime import date

from closebook.catalog import PRODUCTS
from closebook.operators import currency, live
from closebook.periods import RUN_DATE
from closebook.plans import crm as crm_plans
from tests.support.tables import (
    crm,
    make_df,
    collect_rows,
    collect_sorted_rows,
    write_warehouse,
)

JUNE = date(2026, 6, 1), date(2026, 6, 30)


def test_max_nacv_and_max_uplift_are_computed_independently(spark):
    schedule = [
        {"nacv": 100, "uplift": 5},
        {"nacv": 80, "uplift": 20},
        {"period_number": 2, "nacv": 999, "uplift": 999},
    ]
    assert collect_rows(
        live.first_period_nacv(make_df(spark, "crm_nacv", schedule))
    ) == [(1, 100, 20, 2)]


def test_fx_conversion_rounds_half_away_from_zero_and_rounds_total_once(spark):
    deals = [
        {"currency": "EUR", "alder_sl": 2.01},
        {"currency": "EUR", "alder_sl": -2.01},
        {"currency": "GBP", "alder_sl": 1, "fir_cpi": 1, "support_acv": 1},
        {"currency": "EUR"},
    ]
    rates = [{"currency": "EUR", "rate": 2}, {"currency": "GBP", "rate": 3}]
    amounts = live.usd_amounts(crm(spark, deals, rates=rates))
    assert collect_sorted_rows(
        amounts, "opportunity_id", "alder_sl", "total_acv_usd", "nacv_usd"
    ) == [
        (1, 1.01, 1.01, 0),
        (2, -1.01, -1.01, 0),
        (3, 0.33, 1, 0),
        (4, 0, 0, 0),
    ]


def test_invalid_fx_rates_default_to_one_or_duplicate_deals_and_revaluation_reports_diff(
    spark,
):
    rates = [
        {"currency": "AAA", "rate": 2},
        {"currency": "AAA", "rate": 2},
        {"currency": "BBB", "rate": 4, "start_date": "2026-06-10"},
        {"currency": "BBB", "rate": 9, "start_date": "2026-06-11"},
        {"currency": "CCC", "rate": 0},
        {"currency": "CCC", "rate": 5, "start_date": "2019-01-01"},
    ]
    deals = [
        {"currency": code, "alder_sl": 100} for code in ("AAA", "BBB", "CCC", "DDD")
    ]
    tables = crm(spark, deals, rates=rates)
    facts = live.live_facts(tables, RUN_DATE)
    assert collect_sorted_rows(
        facts, "native_currency", "fx_rate", "total_acv_usd"
    ) == [
        ("AAA", 2, 50),
        ("AAA", 2, 50),
        ("BBB", 1, 100),
        ("CCC", 0, 100),
        ("DDD", 1, 100),
    ]
    revalued = currency.as_of_revaluation(tables, RUN_DATE)
    expected_diffs = [("AAA", 50), ("BBB", 75), ("CCC", 80), ("DDD", None)]
    assert collect_sorted_rows(revalued, "currency", "diff") == expected_diffs


def test_only_pure_price_uplifts_are_classified_as_cpi(spark):
    cases = [(0, 5), (None, 5), (5, 5), (9, 5), (-5, 5), (0, 0), (0, None)]
    schedule = [
        {"opportunity_id": n, "nacv": nacv, "uplift": uplift}
        for n, (nacv, uplift) in enumerate(cases, 1)
    ]
    labels = live.classify_deals(crm(spark, [{}] * len(cases), schedule=schedule))
    assert collect_sorted_rows(labels.filter("segment = 'CPI'"), "opportunity_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_labels_ignore_ascii_case_and_trailing_spaces_only(spark):
    deals = [
        {"stage": "CLOSED WON  ", "via_reseller": True, "lead_source": "Partner"},
        {
            "stage": " Closed Won",
            "lead_source": "x\nPARTNER",
            "deal_type": "new business ",
        },
        {"stage": "Clo\N{LATIN SMALL LETTER LONG S}ed Won", "account_id": None},
    ]
    labels = live.classify_deals(crm(spark, deals, accounts=[{"tier": "tier 2 "}]))
    assert collect_sorted_rows(labels.drop("is_closed_pending", "segment")) == [
        (1, True, "Enterprise", "Solex", "Existing"),
        (2, False, "Enterprise", "Partner", "New"),
        (3, False, "Non-Enterprise", "Direct", "Existing"),
    ]


def test_live_facts_include_period_bounds_and_sort_by_close_date_desc(spark, tmp_path):
    deals = [
        *({"close_date": day} for day in ("2026-05-31", "2026-06-01", "2026-07-01")),
        *({"close_date": "2026-06-30", "uoid": key} for key in ("b", None, "a")),
        {"is_deleted": None},
        {"is_deleted": True},
        {"account_id": 99},
    ]
    data_dir = write_warehouse(tmp_path, crm_opportunities=deals, crm_accounts=[{}])
    assert collect_rows(
        crm_plans.live_facts(spark, data_dir), "close_date", "uoid"
    ) == [
        ("2026-06-30", None),
        ("2026-06-30", "a"),
        ("2026-06-30", "b"),
        ("2026-06-01", None),
    ]
    may_facts = crm_plans.live_facts(spark, data_dir, period_start=date(2026, 5, 1))
    assert collect_rows(may_facts, "eom") == [("2026-05-31",)]


def test_horizon_is_month_end_two_months_ahead(spark):
    tables = crm(spark, [{"close_date": "2027-02-28"}, {"close_date": "2027-03-01"}])
    facts = live.live_facts(tables, date(2026, 12, 31), end=date(2027, 12, 31))
    assert collect_rows(facts, "close_date") == [("2027-02-28",)]


def test_control_totals_round_once_and_default_to_product_subset(spark):
    fractional_deal = {"currency": "EUR", "alder_sl": 5, "uoid": "same"}
    null_geo_deal = {
        "account_id": 2,
        "alder_sl": 100,
        "cedar_sl": 50,
        "stage": "6 - Closed/Pending",
    }
    tables = crm(
        spark,
        [fractional_deal] * 3 + [null_geo_deal],
        [{}, {"geo": None}],
        rates=[{"rate": 6}],
    )
    totals = live.control_totals(tables, RUN_DATE, *JUNE)
    assert collect_rows(totals) == [(None, 0, 0, 100), ("AMER", 1, 3, 3)]
    assert (
        live.control_totals(tables, RUN_DATE, *JUNE, PRODUCTS).first().total_acv_usd
        == 150
    )
