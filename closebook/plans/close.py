"""Reconciliation checks, the publish gate, the month-end close and the dashboard refresh.

Uploads and balances already loaded into ``output`` are read from that location.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.jobs import close, dashboard, deliveries, validation
from closebook.jobs.month import MonthFigures
from closebook.operators import arr, checks, mappings, overrides, retention, workforce
from closebook.periods import RUN_DATE, last_closed_month, month_start
from closebook.sources.folders import read_upload_folders
from closebook.sources.scratch import materialized, workspace
from closebook.sources.store import Store


def check_acv_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile approved bookings to Finance's metrics report within 0.1% and log the results."""
    books = Books(spark, data_dir, run_date, output)
    results = checks.acv_history(books.approved_facts, books.table("reported_figures"))
    return _record_check(books, output, "acv_history", results)


def check_live_vs_flash(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile live geo totals to the last locked month's upload within 0.1% and log the results."""
    books = Books(spark, data_dir, run_date, output)
    results = checks.reconcile_live_vs_flash(
        books.current_uploads, books.crm, books.locks, run_date
    )
    return _record_check(books, output, "live_vs_flash", results)


def check_arr_total(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile the latest balance total to reported ARR details within 0.1% and log the results."""
    books = Books(spark, data_dir, run_date, output)
    latest_dates = books.balance_dates[-1:]
    figures = books.table("reported_figures")
    results = checks.arr_total(
        books.balances_on(latest_dates), max(latest_dates, default=None), figures
    )
    return _record_check(books, output, "arr_total", results)


def check_retention(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile customer gross and net retention to Finance's within 0.1% and log the results."""
    books = Books(spark, data_dir, run_date, output)
    figures = books.table("reported_figures")
    periods = checks.reported_retention(figures).select("period").distinct().collect()
    balance_dates = retention.required_balance_dates(
        books.balance_dates, (row.period for row in periods)
    )
    months = arr.months_from_dates(spark, balance_dates)
    monthly_arr = arr.customer_monthly_arr(books.balances_on(balance_dates), months)
    results = checks.reconcile_customer_retention(
        retention.customer_retention(monthly_arr, months), figures
    )
    return _record_check(books, output, "retention", results)


def check_headcount(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile active headcount by geo exactly to the HR report and log the results."""
    books = Books(spark, data_dir, run_date, output)
    figures = books.table("reported_figures")
    months = checks.reported_metrics(figures, "headcount").select("period").distinct()
    headcount = workforce.headcount_monthly(
        books.table("hr_employees"), months, ["geo"]
    )
    return _record_check(
        books, output, "headcount", checks.headcount(headcount, figures)
    )


def check_watchlist(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile watchlist customers' ARR with signed-off amounts to the cent and log the results."""
    books = Books(spark, data_dir, run_date, output)
    balances = arr.month_end_balances(books.balances, books.balance_months)
    # Materialize the watchlist so Spark knows it is small and filters balances without a shuffle.
    with materialized(
        checks.signed_off_arr(books.table("reported_figures"))
    ) as signed_off:
        return _record_check(
            books, output, "watchlist", checks.reconcile_watchlist(balances, signed_off)
        )


def check_fx_coverage(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Check and log whether each currency and month with live deals has exactly one usable rate."""
    books = Books(spark, data_dir, run_date, output)
    return _record_check(
        books, output, "fx_coverage", checks.fx_coverage(books.crm, run_date)
    )


def check_overrides_settled(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Check and log whether the approved upload reflects Finance's overrides in locked months."""
    books = Books(spark, data_dir, run_date, output)
    decisions = overrides.latest_decisions(
        *map(books.table, ["finance_approvals", "finance_overwrites"])
    )
    deals = books.table("crm_opportunities")
    results = overrides.check_settlement(
        decisions, deals, books.approved_facts, books.locks
    )
    return _record_check(books, output, "overrides_settled", results).drop("passed")


def dimension_map_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, duplicate and unused mappings for products, teams and departments."""
    table_names = (
        "dimension_maps",
        "crm_opportunities",
        "hr_employees",
        "expense_lines",
    )
    return mappings.find_mapping_issues(*map(Books(spark, data_dir).table, table_names))


def publish_gate(
    spark: SparkSession,
    data_dir: str,
    close_month: date | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run and log the close checks and gate each metric. If strict, raise if any is withheld."""
    store = Store(spark, output)
    books = Books(spark, data_dir, run_date, output)
    month = month_start(close_month or last_closed_month(run_date))
    with workspace(spark) as materializer, store.commit() as transaction:
        figures = MonthFigures(books, month, lambda: books.approved_facts, materializer)
        gate_results = validation.run_publish_gate(transaction, figures)
    if strict:
        validation.require_publishable(store.snapshot(), month)
    return gate_results


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    close_month: date | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Close a month and publish passing metrics. If strict, raise afterwards if any is withheld."""
    store = Store(spark, output)
    month = month_start(close_month or last_closed_month(run_date))
    figures = close.close_month(store, Books(spark, data_dir, run_date, output), month)
    if strict:
        validation.require_publishable(store.snapshot(), month)
    return figures


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Atomically replace the datasets for the four dashboard tabs and return the monthly KPIs."""
    with Store(spark, output).commit() as transaction:
        return dashboard.refresh_dashboard(
            transaction, Books(spark, data_dir, run_date, output)
        )


def deliveries_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    balances_dir: str,
    uploads_dir: str,
    output: str,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load new balances and upload folders, close the month, and compare the dashboard KPIs."""
    store = Store(spark, output)
    books = Books(spark, data_dir, run_date)
    balances = Books(spark, balances_dir).balances
    files = read_upload_folders(spark, uploads_dir)
    return deliveries.process_delivery(store, books, balances, files)


def _record_check(
    books: Books, output: str | None, check_name: str, results: DataFrame
) -> DataFrame:
    with Store(books.spark, output).commit() as transaction:
        return validation.record_check(
            transaction, last_closed_month(books.run_date), check_name, results
        )
