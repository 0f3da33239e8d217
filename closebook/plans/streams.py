"""Streaming jobs that run until all available input is processed.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.catalog import DATA_SHEET
from closebook.periods import RUN_DATE
from closebook.sources.store import Store
from closebook.sources.warehouse import Warehouse
from closebook.streaming import deals, ledgers, uploads

_CHANGE_FEED_TABLE = "crm_opportunity_changes"


def stream_workbook_inbox(
    spark: SparkSession, folder: str, sheet: str = DATA_SHEET, output: str | None = None
) -> DataFrame:
    """Ingest each workbook that arrives in a folder exactly once and return its audit record."""
    store = Store(spark, output)
    uploads.start_workbook_ingestion(folder, store, sheet).awaitTermination()
    return store.read("workbook_receipts").selectExpr(
        "workbook_id",
        "status",
        "rows_out AS n_facts",
        "won_acv_usd",
        "array_max(periods) AS last_eom",
    )


def stream_flash_restatement(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Update period locks and approved totals by month and geo as upload rows arrive."""
    store = Store(spark, output)
    flash_rows = Warehouse(spark, data_dir).stream("flash_rows")
    uploads.start_restatement(flash_rows, store, run_date).awaitTermination()
    return store.read("approved_totals")


def stream_opportunity_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each deal from the CRM change feed into the store."""
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    extract = warehouse.table("crm_opportunities")
    deals.start_deal_upsert(
        warehouse.stream(_CHANGE_FEED_TABLE), extract, store
    ).awaitTermination()
    return deals.DEALS.read(store.snapshot())


def stream_live_bookings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Update the open month's won and pending bookings by geo from the CRM change feed."""
    store = Store(spark, output)
    books = Books(spark, data_dir)
    change_feed = books.warehouse.stream(_CHANGE_FEED_TABLE)
    deals.start_live_bookings(
        change_feed, books.crm, store, run_date
    ).awaitTermination()
    return store.read("open_month_bookings")


def stream_locked_period_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each CRM change that affects a month locked to an upload."""
    store = Store(spark, output)
    books = Books(spark, data_dir, store=output)
    change_feed = books.warehouse.stream(_CHANGE_FEED_TABLE)
    extract = books.table("crm_opportunities")
    deals.start_locked_period_alerts(
        change_feed, extract, books.locks, store
    ).awaitTermination()
    return store.read("locked_period_alerts")


def stream_daily_stage_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily counts of deal transitions between open, pending, won, lost and deleted."""
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    extract = warehouse.table("crm_opportunities")
    deals.start_stage_moves(
        warehouse.stream(_CHANGE_FEED_TABLE), extract, store
    ).awaitTermination()
    return store.read("stage_moves")


def stream_arr_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh ARR totals by geo and product to the latest balance date as snapshots arrive."""
    store = Store(spark, output)
    balances = Warehouse(spark, data_dir).stream("arr_balances")
    ledgers.start_arr_refresh(balances, store).awaitTermination()
    return store.read("arr_totals")


def stream_expense_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update monthly expense totals by department from deduplicated ledger lines."""
    store = Store(spark, output)
    expense_lines = Warehouse(spark, data_dir).stream("expense_lines")
    ledgers.start_expense_postings(expense_lines, store).awaitTermination()
    return store.read("expense_totals")
