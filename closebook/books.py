"""Base tables shared across reports, backed by a single warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.operators import (
    arr,
    expenses,
    flash,
    locks,
    retention,
    routing,
    workforce,
)
from closebook.operators.live import Crm
from closebook.operators.series import calendar_months
from closebook.operators.skew import lazy_hot_keys
from closebook.periods import (
    FIRST_REPORTED_MONTH,
    RUN_DATE,
    last_closed_month,
    month_start,
)
from closebook.sources.store import Store
from closebook.sources.warehouse import Warehouse


class Books:
    """The company's financial data as of a run date. Each DataFrame is built on first access.

    Uploads and balances already loaded into ``store`` are read from a single snapshot of it,
    instead of from the warehouse's ``flash_rows`` and ``arr_balances``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_date: date = RUN_DATE,
        store: str | None = None,
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, data_dir)
        self.run_date = run_date
        self._stored = Store(spark, store).snapshot() if store else None

    def reading(self, store: Store) -> "Books":
        """Return a new ``Books`` that reads from the store's latest snapshot."""
        return Books(self.spark, self.warehouse.location, self.run_date, store.location)

    def _is_stored(self, table: str) -> bool:
        return self._stored is not None and table in self._stored.tables

    def table(self, name: str) -> DataFrame:
        """Read an input table from the warehouse."""
        return self.warehouse.table(name)

    @cached_property
    def crm(self) -> Crm:
        """Extracted CRM deals with their accounts, contract schedule and FX rates."""
        deals = self.table("crm_opportunities")
        return Crm(
            deals=deals,
            accounts=self.table("crm_accounts"),
            schedule=self.table("crm_nacv"),
            rates=self.table("fx_rates"),
            hot_accounts=lazy_hot_keys(deals, ["account_id"]),
        )

    @cached_property
    def staged_rows(self) -> DataFrame:
        """Raw sheet rows from all Finance uploads, as strings."""
        return self.table("flash_rows")

    @cached_property
    def flash_facts(self) -> DataFrame:
        """Facts from all uploads, including superseded ones."""
        if self._is_stored("upload_facts"):
            return self._stored.read("upload_facts")
        return flash.flash_facts(self.staged_rows)

    @cached_property
    def coverage(self) -> DataFrame:
        """The first and last month covered by each upload."""
        if self._is_stored("upload_facts"):
            return self._stored.read("upload_coverage")
        return locks.upload_coverage(self.staged_rows)

    @cached_property
    def locks(self) -> routing.Locks:
        """The mapping from each locked month to the upload that locks it."""
        if self._is_stored("upload_facts"):
            return routing.Locks.of(self._stored.read("period_locks"))
        return routing.Locks.of(locks.locked_months(self.coverage))

    @cached_property
    def current_uploads(self) -> DataFrame:
        """``flash_facts``, with stored partitions pruned to the uploads that lock a month."""
        if self._is_stored("upload_facts"):
            return self._stored.read("upload_facts", self.locks.upload_ids)
        return self.flash_facts

    @cached_property
    def approved_facts(self) -> DataFrame:
        """Facts for each locked month, taken from the upload that locks it."""
        return routing.approved_facts(self.current_uploads, self.locks)

    @cached_property
    def unified_facts(self) -> DataFrame:
        """Approved facts for locked months and live facts for all others."""
        return routing.unified_facts(
            self.current_uploads, self.crm, self.locks, self.run_date
        )

    @cached_property
    def balances(self) -> DataFrame:
        """ARR per subscription and balance date."""
        if self._is_stored("arr_balances"):
            return self._stored.read("arr_balances")
        return self.table("arr_balances")

    def balances_on(self, dates: Sequence[date]) -> DataFrame:
        """Return balances for the given dates, using literals so the scan can prune the rest."""
        if self._is_stored("arr_balances"):
            return self._stored.read("arr_balances", dates)
        return self.balances.filter(col("balance_date").isin(list(dates)))

    @cached_property
    def balance_dates(self) -> list[date]:
        """The last balance date of each month with balances, in ascending order."""
        if self._is_stored("arr_balances"):
            dates = map(date.fromisoformat, self._stored.partitions("arr_balances"))
            return list({month_start(day): day for day in dates}.values())
        return sorted(
            row.balance_date for row in arr.balance_months(self.balances).collect()
        )

    def changed_balance_dates(self, previous_books: "Books") -> list[date]:
        """Return the ``balance_dates`` added, removed or replaced between two store snapshots."""
        old_dates = set(previous_books.balance_dates)
        new_dates = set(self.balance_dates)
        new_snapshot = self._stored
        old_snapshot = previous_books._stored
        unchanged = {
            day
            for day in old_dates & new_dates
            if new_snapshot.is_unchanged("arr_balances", day, old_snapshot)
        }
        return sorted((old_dates | new_dates) - unchanged)

    @cached_property
    def balance_months(self) -> DataFrame:
        """The months that have balances, each with its last balance date."""
        return arr.months_from_dates(self.spark, self.balance_dates)

    @cached_property
    def monthly_arr(self) -> DataFrame:
        """Month-end ARR per customer for each month in ``balance_months``."""
        return arr.customer_monthly_arr(self.balances, self.balance_months)

    @cached_property
    def retention(self) -> DataFrame:
        """Twelve-month retention per customer for each month in ``balance_months``."""
        return retention.customer_retention(self.monthly_arr, self.balance_months)

    @cached_property
    def reported_months(self) -> DataFrame:
        """All months from the first reported month through the last closed month."""
        return calendar_months(
            self.spark, FIRST_REPORTED_MONTH, last_closed_month(self.run_date)
        )

    @cached_property
    def headcount(self) -> DataFrame:
        """Headcount, joiners and leavers for each reported month."""
        return workforce.headcount_monthly(
            self.table("hr_employees"), self.reported_months
        )

    @cached_property
    def department_tree(self) -> DataFrame:
        """The department hierarchy as (department, ancestor) pairs."""
        return expenses.department_tree(self.table("dimension_maps"))

    @cached_property
    def sales_and_marketing_expense(self) -> DataFrame:
        """Sales and marketing expense by month and ledger account."""
        expense_lines = self.table("expense_lines")
        return expenses.sales_and_marketing_expense(expense_lines, self.department_tree)
