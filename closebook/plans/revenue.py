"""Queries on recurring revenue and retention."""

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.jobs import balances
from closebook.operators import arr, retention
from closebook.sources.store import Store


def latest_arr_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest balance snapshot from a warehouse or a store of loaded balances."""
    store = Store(spark, data_dir)
    if balances.TABLE in store.snapshot().tables:
        return balances.read_latest_balances(store)
    return arr.latest_balances(Books(spark, data_dir).balances)


def arr_partition_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the incoming balance date partitions and return totals for all stored balances."""
    snapshot = balances.load_balances(
        Store(spark, output), Books(spark, data_dir).balances
    )
    return arr.delivery_totals(snapshot.read(balances.TABLE))


def customer_monthly_arr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's month-end ARR with subscription and product counts."""
    monthly_arr = Books(spark, data_dir, store=output).monthly_arr
    return Store(spark, output).write_table("customer_monthly_arr", monthly_arr)


def arr_walk(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Break down monthly ARR movement into new, returning, expansion, contraction and churn."""
    books = Books(spark, data_dir, store=store)
    return arr.arr_walk(books.monthly_arr, books.balance_months)


def arr_momentum(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report ARR by month, geo and product with month-over-month and year-over-year change."""
    books = Books(spark, data_dir, store=store)
    return arr.arr_momentum(books.balances, books.balance_months)


def customer_retention(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return rolling twelve-month gross and net retention per customer and month."""
    return Books(spark, data_dir, store=store).retention


def retention_trend(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report the company's rolling twelve-month gross, net and customer retention by month."""
    return retention.retention_trend(Books(spark, data_dir, store=store).retention)


def arr_cohorts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track retained customers and ARR over time for each monthly acquisition cohort."""
    books = Books(spark, data_dir, store=store)
    return arr.arr_cohorts(books.monthly_arr, books.balance_months)


def customer_arr_bands(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report customers, ARR and product breadth by month and customer size."""
    return arr.customer_bands(Books(spark, data_dir, store=store).monthly_arr)
