"""Tests for CRM reports and streams, checked against hand-computed results."""

from datetime import date

import pytest

from closebook.errors import HistoryError
from closebook.plans import bookings, close, crm, streams
from tests.support.tables import collect_sorted_rows, write_warehouse

MAY, JUNE = "2026-05-01", "2026-06-01"


def make_change(
    change_id: int, modified_day: int, published_day: int = 28, **overrides
) -> dict:
    modified_at, published_at = (
        f"2026-06-{day:02d} 23:59:59" for day in (modified_day, published_day)
    )
    return {
        "change_id": change_id,
        "modified_at": modified_at,
        "published_at": published_at,
        **overrides,
    }


@pytest.fixture(scope="module")
def edited(tmp_path_factory) -> str:
    """Write a warehouse where deal 1 is lost and re-won, 2 leaves a locked month, and 3 is new."""
    return write_warehouse(
        tmp_path_factory.mktemp("edited"),
        flash_rows=[{}],
        crm_accounts=[{}],
        crm_opportunities=[{"fir_sl": 10}, {"fir_sl": 20, "close_date": "2026-05-05"}],
        crm_opportunity_changes=[
            make_change(5, 20, 20, fir_sl=11),
            *[make_change(6, 20, 21, fir_sl=12)] * 2,
            make_change(7, 18, stage="Closed Lost"),
            make_change(8, 1, opportunity_id=2, close_date="2026-05-05", stage="open"),
            make_change(9, 19, opportunity_id=2, fir_sl=25),
            make_change(10, 19, opportunity_id=3, is_deleted=True),
        ],
    )


def test_as_of_query_includes_only_changes_published_by_that_date(spark, edited):
    def get_amounts_as_of(day: int) -> list[tuple]:
        facts_df = crm.live_facts_as_of(spark, edited, date(2026, 6, day))
        return collect_sorted_rows(facts_df, "opportunity_id", "total_acv_usd")

    assert [get_amounts_as_of(day) for day in (10, 20, 27)] == [
        [(1, 10)],
        [(1, 11)],
        [(1, 12)],
    ]
    assert get_amounts_as_of(28) == [(1, 12), (2, 25)]
    with pytest.raises(HistoryError, match="edits of 2026-06-10"):
        get_amounts_as_of(9)


def test_version_validity_intervals_are_contiguous(spark, edited):
    history_df = crm.opportunity_version_history(spark, edited)
    columns = (
        "opportunity_id",
        "version_no",
        "day(valid_from)",
        "day(valid_to)",
        "change_id",
    )
    assert collect_sorted_rows(history_df, *columns, "native_total") == [
        (1, 1, 10, 18, None, 10),
        (1, 2, 18, 20, 7, 0),
        (1, 3, 20, None, 6, 12),
        (2, 1, 1, 10, 8, 0),
        (2, 2, 10, 19, None, 20),
        (2, 3, 19, None, 9, 25),
        (3, 1, 19, None, 10, 0),
    ]


def test_upsert_keeps_latest_version_of_each_deal(spark, edited):
    deals_df = streams.stream_opportunity_upsert(spark, edited)
    columns = "opportunity_id", "change_id", "fir_sl", "is_deleted"
    assert collect_sorted_rows(deals_df, *columns) == [
        (1, 6, 12, False),
        (2, 9, 25, False),
        (3, 10, None, True),
    ]


def test_locked_period_alerts_ignore_stale_changes(spark, edited):
    alerts_df = streams.stream_locked_period_alerts(spark, edited)
    assert collect_sorted_rows(alerts_df) == [
        (9, 2, MAY, JUNE, "Closed Won", "Closed Won", False, 5)
    ]


def test_stage_transitions_order_late_changes_by_event_time(spark, edited):
    assert collect_sorted_rows(streams.stream_daily_stage_moves(spark, edited)) == [
        ("2026-06-01", "new", "open", 1, 1),
        ("2026-06-18", "won", "lost", 1, 1),
        ("2026-06-19", "new", "deleted", 1, 1),
        ("2026-06-20", "lost", "won", 1, 1),
    ]


def test_integrity_violations_are_counted_by_row(run):
    violations_df = run(
        crm.crm_integrity_check,
        crm_accounts=[{}, {"geo": None}, {"ucid": None}, {"ucid": None}],
        crm_opportunities=[
            {"uoid": "A"},
            {"uoid": "A", "account_id": 9, "close_date": None},
            {"uoid": "a", "account_id": None, "is_deleted": None},
        ],
        crm_nacv=[
            {},
            {"opportunity_id": 2, "period_number": 2},
            *[{"opportunity_id": None}] * 3,
        ],
    )
    assert collect_sorted_rows(violations_df) == [
        ("account_shares_ucid", 4, 2),
        ("account_without_geo", 4, 1),
        ("deal_shares_uoid", 3, 2),
        ("deal_without_account", 3, 2),
        ("deal_without_close_date", 3, 1),
        ("deal_without_delete_flag", 3, 1),
        ("deal_without_nacv", 3, 2),
        ("nacv_without_deal", 5, 3),
    ]


def test_exclusion_funnel_assigns_each_deal_its_first_failed_check(run):
    deals = [
        {},
        {"stage": "closed won "},
        {"stage": "Closed Lost", "is_deleted": True},
        {"is_deleted": True, "account_id": 9},
        {"is_deleted": None, "close_date": None},
        {"close_date": None},
        {"close_date": "2026-09-01", "account_id": None},
        {"close_date": "2026-08-31", "account_id": None},
    ]
    assert collect_sorted_rows(
        run(crm.live_exclusion_funnel, crm_accounts=[{}], crm_opportunities=deals)
    ) == [
        (None, "no_close_date", 1),
        (None, "no_delete_flag", 1),
        (JUNE, "booked", 2),
        (JUNE, "deleted", 1),
        (JUNE, "not_closed", 1),
        ("2026-08-01", "no_account", 1),
        ("2026-09-01", "beyond_horizon", 1),
    ]


def test_nacv_schedule_must_match_product_amounts_to_the_cent(run):
    nacv = [(1, 4), (1, 5), (2, 5.01), (3, None)]
    mismatches_df = run(
        crm.nacv_product_mismatch,
        crm_accounts=[{}],
        crm_opportunities=[*[{"fir_sl": 2, "support_acv": 3}] * 4, {}],
        crm_nacv=[
            {"opportunity_id": deal_id, "nacv": value} for deal_id, value in nacv
        ],
    )
    assert collect_sorted_rows(mismatches_df, "opportunity_id", "diff", "problem") == [
        (2, 0.01, "differs"),
        (3, -5, "zero_nacv"),
        (4, -5, "no_schedule"),
    ]


def test_constant_currency_uses_latest_loaded_prior_year_rate(run):
    restated_df = run(
        crm.constant_currency_bookings,
        crm_accounts=[{}],
        crm_opportunities=[
            {"currency": c, "fir_sl": 5} for c in ("EUR", "EUR", "JPY", "USD")
        ],
        fx_rates=[
            {"rate": 9, "loaded_at": "2026-05-01 00:00:00"},
            {"rate": 3},
            {"rate": 2, "start_date": "2025-06-01"},
            {"rate": 100, "currency": "JPY"},
        ],
    )
    assert collect_sorted_rows(restated_df.drop("period")) == [
        ("EUR", 10, 3, 2, 3.33, 5, -1.67),
        ("JPY", 5, 100, None, 0.05, None, None),
        ("USD", 5, 1, 1, 5, 5, 0),
    ]


def test_required_fx_rates_must_be_present_unique_and_positive(run):
    deal_currencies = ("EUR", "EUR", "GBP", "JPY", "SEK", "USD", None)
    rates = [("EUR", 2), ("GBP", 1), ("GBP", 1), ("JPY", 0), ("CHF", 0)]
    coverage_df = run(
        close.check_fx_coverage,
        crm_accounts=[{}],
        crm_opportunities=[
            {"currency": currency, "fir_sl": 5} for currency in deal_currencies
        ],
        fx_rates=[
            *({"currency": currency, "rate": rate} for currency, rate in rates),
            {"currency": "SEK", "rate": 9, "start_date": "2026-06-02"},
        ],
    )
    assert collect_sorted_rows(coverage_df.drop("period")) == [
        (None, 1, 5, 0, "missing", False),
        ("EUR", 2, 10, 1, "ok", True),
        ("GBP", 1, 5, 2, "duplicate", False),
        ("JPY", 1, 5, 1, "unusable", False),
        ("SEK", 1, 5, 0, "missing", False),
    ]


def test_usd_overflow_error_identifies_the_deal(run):
    overflow_deal = {"opportunity_id": 42, "currency": "IDR", "fir_sl": 2 * 10**12}
    report_df = run(
        bookings.acv_by_geo, crm_accounts=[{}], crm_opportunities=[overflow_deal]
    )
    with pytest.raises(Exception, match="Deal 42 in IDR"):
        report_df.collect()
