"""Tests for reports on uploads and unified facts, checked against hand-computed results."""

from decimal import Decimal

from closebook.plans import bookings
from tests.support.tables import collect_sorted_rows

MARCH, APRIL, MAY, JUNE = (f"2026-0{month}-01" for month in (3, 4, 5, 6))
PENDING = {"stage": "6 - Closed/Pending"}


def make_sheet_row(key: str | None, usd: float | str, **overrides) -> dict:
    return {
        "uoid": key,
        "sfdc_opp_id": key,
        "geo": "AMER",
        "total_acv_usd": usd,
        **overrides,
    }


def test_outlook_reports_won_and_pending_acv_with_source(run):
    outlook_df = run(
        bookings.acv_with_pending,
        flash_rows=[
            make_sheet_row("A", 5, nacv_usd=1),
            make_sheet_row(None, 2, nacv_usd=3, **PENDING),
            make_sheet_row("B", 99, geo=None),
        ],
        crm_accounts=[{}],
        crm_opportunities=[{"uoid": "C", "fir_sl": 8, **PENDING}],
    )
    assert collect_sorted_rows(outlook_df) == [
        (MAY, "AMER", "flash", 5, 2, 7, 4, 1),
        (JUNE, "AMER", "live", 0, 8, 8, 0, 1),
    ]


def test_subtotals_distinguish_rollup_rows_from_null_dimensions(run):
    rows = [
        make_sheet_row("A", 1, ucid="C1"),
        make_sheet_row("B", 2, ucid="C1", geo=None),
        make_sheet_row("C", 4),
    ]
    subtotals_df = run(bookings.acv_subtotals, flash_rows=rows)
    columns = "rolled_up", "geo", "n_rows", "n_customers", "total_acv_usd"
    expected_by_geo = [(7, None, 1, 1, 2), (7, "AMER", 2, 1, 5), (15, None, 3, 1, 7)]
    assert (
        collect_sorted_rows(subtotals_df.filter("rolled_up IN (7, 15)"), *columns)
        == expected_by_geo
    )
    grouping_totals_df = subtotals_df.groupBy("rolled_up").sum("total_acv_usd")
    assert collect_sorted_rows(grouping_totals_df) == [
        (grouping_id, 7) for grouping_id in range(16)
    ]


def test_trends_include_months_without_bookings(run):
    amounts = {"2025-05-31": 10, "2025-06-30": 1, "2026-03-31": 2, "2026-05-31": 15}
    rows = [
        make_sheet_row("A", usd, eom=month_end) for month_end, usd in amounts.items()
    ]
    trends = collect_sorted_rows(
        run(bookings.acv_period_trends, flash_rows=rows).drop("geo")
    )
    assert len(trends) == 13
    assert trends[-3:] == [
        (MARCH, 2, 2, 2, 13, None, None),
        (APRIL, 0, 0, 2, 13, None, None),
        (MAY, 15, 15, 17, 18, 10, 0.5),
    ]


def test_top_deals_break_ties_by_key_with_nulls_last(run):
    rows = [make_sheet_row(None, 9), make_sheet_row("a", 9), make_sheet_row("B", 9)]
    rows += [make_sheet_row(f"D{n}", -n) for n in range(9)]
    ranked = collect_sorted_rows(
        run(bookings.top_deals, flash_rows=rows), "rank_no", "uoid"
    )
    assert ranked == list(
        enumerate(["B", "a", None, *(f"D{n}" for n in range(7))], start=1)
    )


def test_each_product_maps_to_exactly_one_family(run):
    mappings = [
        ("alder", "b"),
        ("alder", "B"),
        ("fir", "B"),
        ("fir", "B"),
        ("Elm", "B"),
    ]
    families_df = run(
        bookings.acv_by_product_family,
        flash_rows=[{"alder_sl": 1, "elm_sl": 4}, {"fir_cpi": 2, "eom": "2026-04-30"}],
        dimension_maps=[
            {"map_name": "product", "child_name": child, "parent_name": parent}
            for child, parent in mappings
        ],
    )
    assert collect_sorted_rows(families_df) == [
        (APRIL, "B", 1, 2, 3),
        (APRIL, "Unmapped", 4, 0, 4),
    ]


def test_bookings_are_attributed_to_team_of_oldest_matching_deal(run):
    deals = [("A", "North"), ("A", "South"), ("B", "South")]
    teams_df = run(
        bookings.acv_by_booking_team,
        flash_rows=[
            make_sheet_row("A", 1),
            make_sheet_row("A", 1),
            make_sheet_row("B", 4),
            make_sheet_row(None, 8),
        ],
        crm_opportunities=[
            {"sfdc_opp_id": key, "booking_team": team} for key, team in deals
        ],
        dimension_maps=[
            {"map_name": "booking_team", "child_name": "North", "parent_name": "All"}
        ],
    )
    expected = [("All", 2, 2), ("Not in CRM", 1, 8), ("Unmapped", 1, 4)]
    assert collect_sorted_rows(teams_df.drop("period")) == expected


def test_product_lines_unpivot_nonzero_amounts(run):
    rows = [
        {
            "alder_sl": 1,
            "alder_cpi": -2,
            "fir_sl": 0,
            "advisory_services_acv": 3,
            **PENDING,
        }
    ]
    lines_df = run(bookings.deal_product_lines, flash_rows=rows)
    assert collect_sorted_rows(
        lines_df, "product", "measure", "amount_usd", "is_closed_won"
    ) == [
        ("advisory_services", "single", 3, False),
        ("alder", "cpi", -2, False),
        ("alder", "sales_led", 1, False),
    ]


def test_live_flash_discrepancies_are_classified_by_first_matching_cause(run):
    flash_rows = [
        make_sheet_row(key, 5)
        for key in ("flash_only", "row_count", "row_count", "amount")
    ]
    flash_rows += [make_sheet_row("geo", 1, geo="EMEA"), make_sheet_row("match", 6.01)]
    live_keys = ("live_only", "row_count", "amount", "geo", "match")
    gaps_df = run(
        bookings.live_flash_deal_gaps,
        flash_rows=flash_rows,
        crm_accounts=[{}],
        crm_opportunities=[
            {"sfdc_opp_id": key, "close_date": MAY, "fir_sl": 6} for key in live_keys
        ],
    )
    diffs = dict(amount=1, flash_only=-5, geo=5, live_only=6, match=-0.01, row_count=-4)
    assert collect_sorted_rows(gaps_df, "sfdc_opp_id", "gap", "diff") == [
        (k, k, usd) for k, usd in diffs.items()
    ]


def test_pending_deals_are_classified_by_current_outcome(run):
    amounts = {"dropped": 1, "pending": 2, "won": 4, "won_later": 8}
    rows = [
        make_sheet_row(key, usd, eom="2026-04-30", **PENDING)
        for key, usd in amounts.items()
    ]
    second_upload = [
        rows[1],
        make_sheet_row("won", 3, eom="2026-04-30"),
        make_sheet_row("won_later", 3),
    ]
    rows += [row | {"upload_id": 2} for row in second_upload]
    outcomes = collect_sorted_rows(run(bookings.pending_deal_outcomes, flash_rows=rows))
    assert outcomes == [
        *((1, key, 1, usd) for key, usd in amounts.items()),
        (2, "pending", 1, 2),
    ]


def test_concentration_ranks_customers_over_last_twelve_closed_months(run):
    amounts = [("b", 2), ("a", 2), ("c", 7), ("c", -3), ("d", -1), (None, 50)]
    rows = [make_sheet_row("A", usd, ucid=customer) for customer, usd in amounts]
    rows.append(make_sheet_row("A", 99, ucid="b", eom="2025-05-31"))
    assert collect_sorted_rows(
        run(bookings.customer_concentration, flash_rows=rows)
    ) == [
        ("a", 2, 2, 0.25, 0.75),
        ("b", 2, 3, 0.25, 1),
        ("c", 4, 1, 0.5, 0.5),
    ]


def test_attach_rates_count_distinct_customers(run):
    rows = [
        *[{"ucid": "both", "alder_sl": 1, "fir_cpi": 1}] * 2,
        {"ucid": "one", "alder_sl": 1, "fir_sl": 2, "fir_cpi": -2},
        {"ucid": "third", "elm_sl": 1},
        {"ucid": "fourth", "elm_sl": 1},
    ]
    assert collect_sorted_rows(run(bookings.product_attach_rates, flash_rows=rows)) == [
        ("alder", "fir", 2, 1, 0.5, 2),
        ("fir", "alder", 1, 1, 1, 2),
    ]


def test_quantiles_preserve_decimals_beyond_double_precision(run):
    amounts = ["-999999999999.999999", "123456789012.123457", "999999999999.999999"]
    rows = [make_sheet_row("A", usd, geo=usd) for usd in amounts]
    quantiles = run(bookings.approx_deal_size_quantiles, flash_rows=rows).collect()
    assert sorted(row[3:] for row in quantiles) == [
        (Decimal(usd),) * 4 for usd in amounts
    ]
