"""Tests for parsing staged cells and building facts, using hand-computed expected values."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.catalog import FACT_COLUMNS, SHEET_COLUMNS, SHEET_HEADERS
from closebook.errors import SchemaError
from closebook.functions.cells import parse_amount
from closebook.jobs.uploads import audit_files, quarantine_rejects, write_facts
from closebook.operators import flash
from tests.support.tables import make_df, collect_rows, collect_sorted_rows


def make_staged_df(spark, *rows):
    return make_df(spark, "flash_rows", rows)


def cleanse_values(spark, column: str, cases: dict) -> dict:
    cleansed = flash.cleanse_cells(
        make_staged_df(spark, *({column: cell} for cell in cases))
    )
    return dict(
        zip(
            cases,
            (value for _, value in collect_sorted_rows(cleansed, "row_no", column)),
        )
    )


def test_trims_unicode_whitespace(spark):
    cases = {
        None: None,
        "": None,
        "  ": "",
        "\xa0a  B\t\n": "a  B",
        "\N{EM SPACE}é\x85": "é",
    }
    assert cleanse_values(spark, "geo", cases) == cases


def test_date_parsing_requires_full_match_on_first_ten_characters(spark):
    valid_dates = {
        "2026-06-30 12:00:00": "2026-06-30",
        "2026-6-1": "2026-06-01",
        "6/1/2026": "2026-06-01",
        "12/31/2025 0:00": "2025-12-31",
        "2/29/2024": "2024-02-29",
    }
    invalid_formats = [
        "6/1/2026 0:00",
        "46203",
        "06/30",
        " 2026-06-30",
        "2026-6-1\n",
        "2026-06",
    ]
    invalid_dates = ["2/29/2026", "2026-13-01", "0000-01-01", "", None]
    cases = valid_dates | dict.fromkeys(invalid_formats + invalid_dates)
    assert cleanse_values(spark, "eom", cases) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**11), 10**11, places=9), min_size=20, max_size=50))
def test_amounts_round_half_up_in_fixed_and_scientific_notation(spark, numbers):
    staged = make_staged_df(
        spark, *({"fir_sl": f"{n:f}", "fir_cpi": f"{n:E}"} for n in numbers)
    )
    parsed = staged.selectExpr(
        parse_amount("fir_sl"), parse_amount("fir_cpi")
    ).collect()
    rounded = [
        number.quantize(Decimal("0.000001"), ROUND_HALF_UP) for number in numbers
    ]
    assert [tuple(row) for row in parsed] == list(zip(rounded, rounded))


def test_each_row_becomes_fact_or_is_quarantined_with_reason(spark, store):
    staged = make_staged_df(
        spark,
        {"stage": " Closed Won\t"},
        {"stage": "6 - Closed/Pending", "eom": "2026-06-15"},
        {"stage": "", "eom": None},
        {"stage": "closed won"},
        {"stage": None},
        {"eom": "TBD"},
        {"eom": "2026-06-30"},
    )
    flags = collect_sorted_rows(
        flash.flash_facts(staged), "row_no", "is_closed_won", "is_closed_pending"
    )
    assert flags == [(1, True, False), (2, False, True)]
    rejected = quarantine_rejects(store, staged)
    reasons = [
        reason for _, reason in collect_sorted_rows(rejected, "row_no", "reason")
    ]
    assert reasons == ["blank", "not_closed", "not_closed", "bad_eom", "after_cutoff"]
    assert set(SHEET_COLUMNS) < set(store.read("rejected_rows").columns)


def test_explicit_cutoff_overrides_upload_date(spark):
    staged = make_staged_df(spark, {"eom": "2026-06-30"}, {"eom": "2026-07-31"})
    assert collect_rows(flash.flash_facts(staged, cutoff=date(2026, 6, 30)), "eom") == [
        ("2026-06-30",)
    ]


def test_only_tier_and_channel_are_relabelled(spark):
    tiers = ["Enterprise", "Non-Enterprise", "Strategic", "  "]
    failed_lookups = {"fulfillment_channel": "#N/A", "geo": "#N/A"}
    staged = make_staged_df(spark, *(failed_lookups | {"tier": tier} for tier in tiers))
    assert collect_rows(
        flash.flash_facts(staged), "tier", "fulfillment_channel", "geo"
    ) == [
        (tier, "Unknown", "#N/A") for tier in ("Tier 1/2", "Tier 3", "Strategic", None)
    ]


def test_no_closed_deals_logs_warning_and_preserves_schema(spark, store, caplog):
    staged = make_staged_df(spark, {"stage": "Closed Lost"})
    facts = write_facts(store, staged)
    assert facts.columns == [*flash.ROW_KEY, *FACT_COLUMNS] and facts.isEmpty()
    assert collect_rows(
        audit_files(store, staged), "rows_in", "rows_out", "periods"
    ) == [(1, 0, [])]
    assert (
        "No staged row" in caplog.text
        and "flash.xlsx of upload 1 yields no" in caplog.text
    )


def test_export_columns_are_mapped_by_header_name(spark):
    headers = ["Remarks", *reversed(SHEET_HEADERS.values()), " Stage\n"]
    export = spark.createDataFrame([headers], headers)
    assert flash.bind_headers(export).first().asDict() == SHEET_HEADERS | {
        "stage": " Stage\n"
    }
    with pytest.raises(SchemaError, match="UCID, KAPOK CPI"):
        flash.bind_headers(export.drop("UCID", "KAPOK CPI"))
