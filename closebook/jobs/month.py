"""Month-end close metrics, computed once so that validation and publishing use the same data."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from closebook.books import Books
from closebook.functions.dates import period_of
from closebook.functions.money import CENTS_TOTAL
from closebook.functions.sql import literal, literals, aliased_columns
from closebook.operators import arr, checks, reports, retention, workforce
from closebook.operators.series import calendar_months
from closebook.periods import last_closed_month, month_end, month_start
from closebook.session import run_concurrently, memoize
from closebook.sources.scratch import Materializer

_BOOKING_KEYS = ["period", "data_source", "geo", "new_vs_existing"]


class _Revenue(NamedTuple):
    by_product: DataFrame
    by_customer: DataFrame
    retention: DataFrame


class MonthFigures:
    """A month's bookings, ARR, retention and headcount, plus the reported figures to reconcile to.

    The last closed month uses the latest balances and lock. Earlier months use those as of that
    month, so later data never leaks into their reports. Each metric is materialized lazily when a
    check first needs it, so checks do not block on metrics they do not use.
    """

    def __init__(
        self,
        books: Books,
        month: date,
        get_facts: Callable[[], DataFrame],
        materialize: Materializer,
    ):
        """``get_facts`` must return unified facts that cover at least the given month."""
        self.books = books
        self.month = month
        self._hold = materialize
        self._is_past = month < last_closed_month(books.run_date)
        self._open_month = month_start(books.run_date)
        self._bookings = memoize(lambda: self._total_bookings(get_facts()))
        self._newest_date = memoize(self._find_balance_date)
        self._revenue = memoize(self._read_balances)
        self._headcount = memoize(self._count_heads)
        self._lines = memoize(self._read_reported)

    def reports(self) -> dict[str, DataFrame]:
        """Return the report to publish for each metric."""
        revenue = self._revenue()
        arr_expr = f"CAST(coalesce(arr, 0) AS {CENTS_TOTAL}) AS arr"
        return {
            "acv_history": self._booked(self.month).drop("is_closed_won"),
            "acv_live": self._booked(self._open_month).drop("is_closed_won"),
            "arr": revenue.by_product.selectExpr(
                "balance_date", "geo", "product", arr_expr
            ),
            "retention": retention.retention_trend(revenue.retention),
            "headcount": self._headcount(),
        }

    def checks(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the checks that gate the close, as callables that build each query lazily."""
        books, get_revenue = self.books, self._revenue
        crm = books.crm
        uploads = books.current_uploads
        run_date = books.run_date
        locks = books.locks.up_to(self.month) if self._is_past else books.locks
        open_month_range = self._open_month, month_end(run_date)

        def get_approved_bookings() -> DataFrame:
            return self._booked(self.month).filter("data_source = 'flash'")

        def get_reported_figures() -> DataFrame:
            return self._lines().filter(
                f"{period_of('report_month')} = {literal(self.month)}"
            )

        def check_arr_total() -> DataFrame:
            reported_figures = self._lines()
            return checks.arr_total(
                get_revenue().by_product, self._newest_date(), reported_figures
            )

        return {
            "acv_history": lambda: checks.acv_history(
                get_approved_bookings(), get_reported_figures()
            ),
            "live_vs_flash": lambda: checks.reconcile_live_vs_flash(
                uploads, crm, locks, run_date
            ),
            "fx_coverage": lambda: checks.fx_coverage(crm, run_date, *open_month_range),
            "arr_total": check_arr_total,
            "watchlist": lambda: checks.reconcile_watchlist(
                get_revenue().by_customer, checks.signed_off_arr(get_reported_figures())
            ),
            "retention": lambda: checks.reconcile_customer_retention(
                get_revenue().retention, get_reported_figures()
            ),
            "headcount": lambda: checks.headcount(
                self._headcount(), get_reported_figures()
            ),
        }

    def _booked(self, month: date) -> DataFrame:
        return self._bookings().filter(f"period = {literal(month)}")

    def _total_bookings(self, facts: DataFrame) -> DataFrame:
        won_facts = reports.filter_won(
            facts.filter(f"period IN ({literals([self.month, self._open_month])})")
        )
        return self._hold(
            reports.bookings_by(won_facts, [*_BOOKING_KEYS, "is_closed_won"])
        )

    def _find_balance_date(self) -> date | None:
        cutoff = month_end(self.month) if self._is_past else date.max
        return max(
            (day for day in self.books.balance_dates if day <= cutoff), default=None
        )

    def _read_balances(self) -> _Revenue:
        books = self.books
        materialize = self._hold
        latest_date = self._newest_date()
        snapshot = books.balances_on([latest_date] if latest_date else [])
        product_arr = snapshot.groupBy("balance_date", "geo", "product").agg(
            *aliased_columns(arr="sum(arr)")
        )
        balance_dates = retention.required_balance_dates(
            books.balance_dates, [self.month]
        )
        months = arr.months_from_dates(books.spark, balance_dates)
        customer_arr = arr.customer_monthly_arr(
            books.balances_on(balance_dates), months
        )
        by_product, by_customer = run_concurrently(
            books.spark,
            lambda: materialize(product_arr),
            lambda: materialize(customer_arr.select("period", "ucid", "arr")),
        )
        customer_retention = materialize(
            retention.customer_retention(by_customer, months)
        )
        return _Revenue(by_product, by_customer, customer_retention)

    def _count_heads(self) -> DataFrame:
        months = calendar_months(self.books.spark, self.month, self.month)
        return self._hold(
            workforce.headcount_monthly(self.books.table("hr_employees"), months)
        )

    def _read_reported(self) -> DataFrame:
        periods = literals([self.month, month_start(self._newest_date() or self.month)])
        reported_figures = self.books.table("reported_figures")
        return self._hold(
            reported_figures.filter(f"{period_of('report_month')} IN ({periods})")
        )
