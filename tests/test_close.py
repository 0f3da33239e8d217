"""Tests for checks, the publish gate, monthly close and dashboard, using hand-verifiable data."""

from datetime import date
from pathlib import Path

import pytest

from closebook.errors import PublishBlockedError
from closebook.jobs import validation
from closebook.operators.checks import reconcile
from closebook.plans import bookings, close, revenue, workbooks
from tests.support.tables import (
    add_file,
    collect_rows,
    collect_sorted_rows,
    write_warehouse,
)
from tests.support.xlsx import make_deal_workbook

MAY = date(2026, 5, 1)
TABS = ("tab_recurring_revenue", "tab_bookings", "tab_retention", "tab_efficiency")


@pytest.fixture
def agreed_books(tmp_path) -> str:
    """Write a warehouse that reconciles with May's reported figures. Headcount is not reported."""
    reported = {"acv": 100, "arr": 60, "watch_arr": 60, "grr": 1, "nrr": 1.2}
    return write_warehouse(
        tmp_path,
        flash_rows=[{"geo": "AMER", "total_acv_usd": 100}],
        crm_accounts=[{}],
        crm_opportunities=[
            {"close_date": "2026-05-10", "alder_sl": 100},
            {"alder_sl": 7},
        ],
        arr_balances=[{"balance_date": "2025-05-31", "arr": 50}, {"arr": 60}],
        hr_employees=[{}, {}],
        reported_figures=[
            {"metric": metric, "geo": "AMER", "ucid": "C1", "reported_value": value}
            for metric, value in reported.items()
        ],
    )


def test_reconcile_has_inclusive_tolerance_matches_null_keys_and_fails_unmatched_rows(
    spark,
):
    actual_df = spark.sql(
        "VALUES (NULL, -999), ('a', 1001), ('b', 1001.01), ('d', 0) t(k, actual)"
    )
    expected_df = spark.sql(
        "VALUES (NULL, -1000), ('a', 1000), ('b', 1000), ('c', 0) t(k, expected)"
    )
    results = collect_sorted_rows(
        reconcile(actual_df, expected_df, ["k"]), "k", "passed"
    )
    assert results == [
        (None, True),
        ("a", True),
        ("b", False),
        ("c", False),
        ("d", False),
    ]


def test_check_is_logged_by_close_month_and_overwritten_on_rerun(
    spark, store, agreed_books
):
    for run_date in (date(2026, 6, 15), date(2026, 7, 2), date(2026, 6, 16)):
        close.check_arr_total(spark, agreed_books, run_date, output=store.location)
    assert collect_sorted_rows(
        store.read(validation.LOG_TABLE), "close_month", "check_name", "passed"
    ) == [
        ("2026-05-01", "arr_total", True),
        ("2026-06-01", "arr_total", True),
    ]


def test_unchecked_metric_cannot_be_published(spark, store, agreed_books):
    with pytest.raises(
        PublishBlockedError, match=r"arr \(not checked\)"
    ), store.commit() as txn:
        validation.publish(txn, MAY, "arr", spark.range(1))
    with pytest.raises(PublishBlockedError) as exc_info:
        close.publish_gate(spark, agreed_books, strict=True, output=store.location)
    assert exc_info.value.reasons == {"headcount": "not checked"}
    with store.commit() as txn:
        validation.publish(txn, MAY, "arr", spark.range(1))


def test_monthly_close_atomically_publishes_only_passing_metrics(
    spark, store, agreed_books, tmp_path, crash, caplog
):
    def read_published_figures() -> dict[str, float]:
        return dict(
            collect_sorted_rows(
                store.read("published_figures"), "figure", "published_value"
            )
        )

    with crash(3):
        close.monthly_close(spark, agreed_books, output=store.location)
    assert not any(table.startswith("published") for table in store.snapshot().tables)
    n_logged = store.read(validation.LOG_TABLE).count()

    close.monthly_close(spark, agreed_books, output=store.location)
    assert read_published_figures() == {
        "closed_acv": 100,
        "open_acv": 7,
        "arr": 60,
        "grr": 1,
        "nrr": 1.2,
    }
    assert collect_rows(store.read("published_arr"), "arr") == [(60,)]
    assert "published_headcount" not in store.snapshot().tables
    assert "headcount (not checked)" in caplog.text

    add_file(tmp_path, "arr_balances", [{"arr": 0.01}])
    with pytest.raises(PublishBlockedError, match=r"arr \(1 of 2 checks failed\)"):
        close.monthly_close(spark, agreed_books, strict=True, output=store.location)
    assert sorted(read_published_figures()) == ["closed_acv", "grr", "nrr", "open_acv"]
    assert (
        store.read("published_arr").isEmpty()
        and store.read("published_acv_live").count() == 1
    )
    assert collect_sorted_rows(store.read("withheld_metrics"), "metric") == [
        ("arr",),
        ("headcount",),
    ]
    assert store.read(validation.LOG_TABLE).count() == n_logged


def test_dashboard_tabs_refresh_atomically(spark, store, agreed_books, tmp_path, crash):
    close.dashboard_refresh(spark, agreed_books, output=store.location)
    old_snapshot = store.snapshot()
    add_file(tmp_path, "arr_balances", [{"arr": 40}])
    with crash():
        close.dashboard_refresh(spark, agreed_books, output=store.location)
    assert store.snapshot().tables == old_snapshot.tables

    headlines_df = close.dashboard_refresh(spark, agreed_books, output=store.location)
    may_df = headlines_df.filter("period = '2026-05-01'")
    assert collect_rows(may_df, "acv_source", "won_acv_usd", "arr", "nrr") == [
        ("flash", 100, 100, 2)
    ]
    assert all(store.snapshot().tables[tab] != old_snapshot.tables[tab] for tab in TABS)
    old_rows = collect_sorted_rows(
        old_snapshot.read("tab_retention"), "period", "n_paying", "nrr"
    )
    assert old_rows == [("2025-05-01", 1, None), ("2026-05-01", 1, 1.2)]


def test_closing_prior_month_uses_its_own_balances_and_period_lock(
    spark, store, tmp_path
):
    april_figure = {"report_month": "2026-04-01", "ucid": "C1", "reported_value": 50}
    data_dir = write_warehouse(
        tmp_path,
        flash_rows=[
            {"eom": "2026-04-30", "geo": "AMER", "total_acv_usd": 4},
            {"total_acv_usd": 5},
        ],
        crm_accounts=[{}],
        crm_opportunities=[{"close_date": "2026-04-10", "alder_sl": 4}],
        arr_balances=[{"balance_date": "2026-04-30", "arr": 50}, {"arr": 60}],
        reported_figures=[
            april_figure | {"metric": "arr"},
            {"metric": "arr", "reported_value": 60},
        ],
    )
    for month, expected in ((date(2026, 4, 1), (50, True)), (MAY, (60, False))):
        figures_df = close.monthly_close(spark, data_dir, month, output=store.location)
        by_name = {row.figure: row for row in figures_df.collect()}
        assert (
            by_name["arr"].published_value,
            by_name["open_acv"].published,
        ) == expected


@pytest.fixture
def delivered(tmp_path) -> tuple[str, str]:
    """Write May balances and a May workbook that supersede the data in ``agreed_books``."""
    (upload_dir := tmp_path / "uploads" / "2").mkdir(parents=True)
    workbook = make_deal_workbook([{"geo": "AMER", "total_acv_usd": 250}])
    (upload_dir / "1__2026-06-15__may.xlsx").write_bytes(workbook)
    add_file(tmp_path / "balances", "arr_balances", [{"arr": 75}])
    return str(tmp_path / "balances"), str(tmp_path / "uploads")


def test_close_dashboard_and_reports_use_ingested_data(
    spark, store, agreed_books, delivered
):
    balances_dir, uploads_dir = delivered
    for data_dir in (agreed_books, balances_dir):
        revenue.arr_partition_load(spark, data_dir, store.location)
    workbooks.workbook_upload(spark, f"{uploads_dir}/2", 2, store.location)

    figures_df = close.monthly_close(spark, agreed_books, output=store.location)
    computed = dict(collect_sorted_rows(figures_df, "figure", "computed_value"))
    assert (computed["closed_acv"], computed["arr"], computed["nrr"]) == (250, 75, 1.5)
    headlines_df = close.dashboard_refresh(spark, agreed_books, output=store.location)
    assert collect_rows(
        headlines_df.filter("period = '2026-05-01'"), "won_acv_usd", "arr"
    ) == [(250, 75)]
    check_df = close.check_arr_total(spark, agreed_books, output=store.location)
    assert collect_rows(check_df, "actual", "passed") == [(75, False)]

    # Corrupt the staging table on purpose: a report backed by the store must not read it.
    Path(agreed_books, "flash_rows.parquet", "0.parquet").write_bytes(b"no table")
    report_df = bookings.acv_by_geo(spark, agreed_books, store=store.location)
    assert collect_sorted_rows(report_df, "period", "total_acv_usd") == [
        ("2026-05-01", 250),
        ("2026-06-01", 7),
    ]


def test_deliveries_commit_atomically_and_preserve_prior_snapshot(
    spark, store, agreed_books, delivered, crash
):
    revenue.arr_partition_load(spark, agreed_books, store.location)
    with crash(5):
        close.deliveries_to_dashboard(spark, agreed_books, *delivered, store.location)
    assert collect_rows(
        store.read("headlines").filter("period = '2026-05-01'"), "arr"
    ) == [(60,)]
    assert not {"unified_facts", "published_figures"} & store.snapshot().tables.keys()

    comparison_df = close.deliveries_to_dashboard(
        spark, agreed_books, *delivered, store.location
    )
    columns = (
        "state",
        "upload_id",
        "won_acv_usd",
        "arr",
        "nrr",
        "n_acv_failed",
        "withheld",
    )
    assert collect_sorted_rows(
        comparison_df.filter("period = '2026-05-01'"), *columns
    ) == [
        (
            "after",
            2,
            250,
            75,
            1.5,
            1,
            ["acv_history", "acv_live", "arr", "headcount", "retention"],
        ),
        ("before", 1, 100, 60, 1.2, 0, None),
    ]
    assert collect_sorted_rows(comparison_df, "count(*)", "count(withheld)") == [
        (2 * 29, 1)
    ]
    assert collect_sorted_rows(store.read("acv_by_geo"), "total_acv_usd") == [
        (7,),
        (250,),
    ]
