"""Build the datasets for the dashboard's four tabs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.books import Books
from closebook.functions.money import CENTS_TOTAL
from closebook.functions.sql import aliased_columns
from closebook.operators import arr, efficiency, reports, retention
from closebook.operators.frames import union_by_name
from closebook.operators.routing import Locks
from closebook.session import run_concurrently
from closebook.sources.scratch import Materializer, workspace
from closebook.sources.store import Draft, Snapshot


class Totals(NamedTuple):
    """Balance, ledger and headcount aggregates used by the dashboard tabs.

    ``product_arr`` holds ``arr`` by balance date, geo and product, with one or more rows per key.
    """

    product_arr: DataFrame
    retention: DataFrame
    expense: DataFrame
    headcount: DataFrame
    department_tree: DataFrame


def refresh_dashboard(
    draft: Draft,
    books: Books,
    totals: Totals | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Write all tabs and the ``headlines`` table in a single commit, and return the headlines.

    The tabs are ``tab_recurring_revenue``, ``tab_bookings``, ``tab_retention`` and
    ``tab_efficiency``. The refresh is atomic for readers that use a single store snapshot.
    Headlines are derived from the written tabs, so the two are always consistent. The publish gate
    is not applied here; that is left to the close job. Pass precomputed ``totals`` or unified
    ``facts`` to avoid recomputing them.
    """
    with workspace(books.spark) as materialize:
        bookings, totals = run_concurrently(
            books.spark,
            lambda: draft.replace(
                "tab_bookings", _build_bookings_tab(facts or books.unified_facts)
            ),
            lambda: totals or compute_totals(books, materialize),
        )
        tabs = {
            "tab_recurring_revenue": arr.arr_momentum(
                totals.product_arr, books.balance_months
            ),
            "tab_retention": totals.retention,
            "tab_efficiency": _build_efficiency_tab(books, bookings, totals),
        }
        draft.replace_all(tabs)
        return draft.replace("headlines", _build_headline_metrics(draft, books.locks))


def compute_totals(books: Books, materialize: Materializer) -> Totals:
    """Aggregate all balances, ledger lines and employee records."""
    month_end_balances = books.balances.filter(
        col("balance_date").isin(books.balance_dates)
    )
    arr_by_product = month_end_balances.groupBy("balance_date", "geo", "product").agg(
        *aliased_columns(arr="sum(arr)")
    )
    product_arr, retention_tab, expense, headcount = run_concurrently(
        books.spark,
        lambda: materialize(arr_by_product),
        lambda: _build_retention_tab(
            books.monthly_arr, books.balance_months, materialize
        ),
        lambda: materialize(books.sales_and_marketing_expense),
        lambda: materialize(books.headcount),
    )
    return Totals(product_arr, retention_tab, expense, headcount, books.department_tree)


def update_totals(
    totals: Totals, previous_books: Books, books: Books, materialize: Materializer
) -> Totals:
    """Incrementally update totals computed from a previous snapshot of the same store.

    Only changed balance dates are reprocessed. Retention is recomputed for their months and the
    same months a year later. Expense and headcount are not read from the store, so they are reused.
    """
    changed_dates = books.changed_balance_dates(previous_books)
    changed_balances = books.balances_on(
        [day for day in books.balance_dates if day in changed_dates]
    )
    unchanged_arr = totals.product_arr.filter(~col("balance_date").isin(changed_dates))

    periods = retention.affected_periods(changed_dates)
    required_dates = retention.required_balance_dates(books.balance_dates, periods)
    months = arr.months_from_dates(books.spark, required_dates)
    monthly_arr = arr.customer_monthly_arr(books.balances_on(required_dates), months)
    updated_retention = _build_retention_tab(monthly_arr, months, materialize)
    is_affected = col("period").isin(periods)
    return totals._replace(
        product_arr=union_by_name(
            unchanged_arr, changed_balances.select(unchanged_arr.columns)
        ),
        retention=union_by_name(
            totals.retention.filter(~is_affected), updated_retention.filter(is_affected)
        ),
    )


def _build_bookings_tab(facts: DataFrame) -> DataFrame:
    """Aggregate won and pending bookings at the finest grain required by the tab's filters."""
    filter_columns = ("is_closed_won", *reports.FILTER_DIMENSIONS, "new_vs_existing")
    return reports.bookings_by(facts, ("period", "data_source", *filter_columns))


def _build_retention_tab(
    monthly_arr: DataFrame, months: DataFrame, materialize: Materializer
) -> DataFrame:
    """Join the retention trend with the monthly count of paying customers."""
    paying_customers = materialize(
        monthly_arr.filter("arr > 0").select("period", "ucid", "arr")
    )
    trend = retention.retention_trend(
        retention.customer_retention(paying_customers, months)
    )
    return (
        paying_customers.groupBy("period")
        .agg(*aliased_columns(n_paying="count(*)"))
        .join(trend, "period", "full")
    )


def _build_efficiency_tab(
    books: Books, bookings: DataFrame, totals: Totals
) -> DataFrame:
    """Join each reported month's sales efficiency with company-wide headcount."""
    ratios = efficiency.sales_efficiency(
        reports.filter_won(bookings),
        totals.expense,
        totals.headcount,
        totals.department_tree,
        books.reported_months,
    )
    total_headcount = totals.headcount.groupBy("period").agg(
        *aliased_columns(headcount="sum(headcount)")
    )
    return ratios.join(total_headcount, "period", "left").fillna({"headcount": 0})


def _build_headline_metrics(snapshot: Snapshot, locks: Locks) -> DataFrame:
    by_month = snapshot.read("tab_recurring_revenue").groupBy("period")
    total_arr = by_month.agg(*aliased_columns(arr=f"CAST(sum(arr) AS {CENTS_TOTAL})"))
    monthly_metrics = snapshot.read("tab_efficiency").join(total_arr, "period", "left")
    return monthly_metrics.join(
        snapshot.read("tab_retention"), "period", "left"
    ).selectExpr(
        "period",
        f"IF({locks.covers('period')}, 'flash', 'live') AS acv_source",
        "won_acv_usd",
        "arr",
        "coalesce(n_paying, 0) AS n_customers",
        "grr",
        "nrr",
        "headcount",
        "sm_expense_usd",
        "acv_per_dollar",
    )
