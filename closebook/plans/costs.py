"""Queries on headcount, expense and sales efficiency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.operators import efficiency, expenses, reports, workforce
from closebook.periods import RUN_DATE, last_closed_month, month_end


def headcount_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report month-end headcount with joiners and leavers by geo and department."""
    return Books(spark, data_dir, run_date).headcount


def manager_headcount_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each manager's direct and total reports as of the end of the last closed month."""
    employees = Books(spark, data_dir).table("hr_employees")
    return workforce.manager_rollup(employees, month_end(last_closed_month(run_date)))


def sm_expense_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and marketing expense by month and ledger account."""
    return Books(spark, data_dir).sales_and_marketing_expense


def department_expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly expense at every level of the department hierarchy."""
    books = Books(spark, data_dir)
    return expenses.department_rollup(
        books.table("expense_lines"), books.department_tree
    )


def sales_efficiency(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Compare each closed month's won bookings with sales and marketing spend and headcount."""
    books = Books(spark, data_dir, run_date, store)
    return efficiency.sales_efficiency(
        reports.filter_won(books.unified_facts),
        books.sales_and_marketing_expense,
        books.headcount,
        books.department_tree,
        books.reported_months,
    )
