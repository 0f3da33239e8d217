"""Queries on the live CRM."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.catalog import CONTROL_PRODUCTS, PRODUCTS
from closebook.jobs import extracts, live_history
from closebook.jobs.overrides import merge_overrides
from closebook.operators import (
    crm_quality,
    currency,
    customers,
    identity,
    live,
    versions,
)
from closebook.periods import RUN_DATE, month_end, month_start
from closebook.sources.store import Store


def live_facts(
    spark: SparkSession,
    data_dir: str,
    period_start: date | None = None,
    period_end: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return a period's bookings facts in USD, newest first. Defaults to the open month."""
    start, end = _resolve_period(period_start, period_end, run_date)
    facts = live.live_facts(Books(spark, data_dir).crm, run_date, start, end)
    return live.sort_for_listing(facts.drop("period"))


def live_facts_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Reconstruct the open month's facts as of a date since the extract (default: month end)."""
    books, (start, end) = Books(spark, data_dir), _resolve_period(None, None, run_date)
    change_feed = books.table("crm_opportunity_changes")
    crm = books.crm.with_deals(
        versions.deals_as_of(books.crm.deals, change_feed, day or end)
    )
    return live.live_facts(crm, run_date, start, end).drop("period")


def live_control_totals(
    spark: SparkSession,
    data_dir: str,
    period_start: date | None = None,
    period_end: date | None = None,
    run_date: date = RUN_DATE,
    all_products: bool = False,
) -> DataFrame:
    """Compute a period's control totals by geo, to be checked before its deal rows are used."""
    start, end = _resolve_period(period_start, period_end, run_date)
    products = PRODUCTS if all_products else CONTROL_PRODUCTS
    return live.control_totals(
        Books(spark, data_dir).crm, run_date, start, end, products
    )


def nacv_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the contract schedule to one first-period NACV and uplift per deal."""
    return live.first_period_nacv(Books(spark, data_dir).table("crm_nacv"))


def deal_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deals by stage, customer class, segment, channel and new or existing customer."""
    return live.classify_deals(Books(spark, data_dir).crm)


def deal_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each deal's amounts to USD at the FX rate of its close month."""
    return live.usd_amounts(Books(spark, data_dir).crm)


def live_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
    run_date: date = RUN_DATE,
    months_per_commit: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill the stored live facts for a range of months. Defaults to all CRM history."""
    store = Store(spark, output)
    crm = Books(spark, data_dir).crm
    return live_history.backfill(
        store, crm, run_date, first_month, last_month, months_per_commit
    )


def live_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    batches: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Merge newly published CRM changes into the stored live facts, backfilling an empty store."""
    store = Store(spark, output)
    books = Books(spark, data_dir)
    change_feed = books.table("crm_opportunity_changes")
    return live_history.refresh(store, books.crm, change_feed, run_date, batches)


def finance_overrides_merge(
    spark: SparkSession,
    data_dir: str,
    approved_amounts: str | None = None,
    overwrites: str | None = None,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Apply Finance's approvals and overwrites (default: the warehouse tables) to live facts."""
    books = Books(spark, data_dir)
    paths = {"finance_approvals": approved_amounts, "finance_overwrites": overwrites}
    logs = (
        spark.read.parquet(path) if path else books.table(name)
        for name, path in paths.items()
    )
    return merge_overrides(
        Store(spark, output), live.live_facts(books.crm, run_date), *logs
    )


def crm_extract_load(
    spark: SparkSession, folder: str, delimiter: str = ",", output: str | None = None
) -> DataFrame:
    """Load a folder of CSV deal extracts into a typed table, quarantining malformed records."""
    loaded = extracts.load_deal_extract(Store(spark, output), folder, delimiter)
    return extracts.read_loaded_records(loaded)


def opportunity_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each deal with its validity interval (SCD Type 2)."""
    books = Books(spark, data_dir)
    history = versions.version_history(
        books.table("crm_opportunities"), books.table("crm_opportunity_changes")
    )
    return Store(spark, output).write_table("deal_versions", history)


def crm_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CRM data quality issues that drop, duplicate or misattribute deals in live bookings."""
    return crm_quality.integrity_check(Books(spark, data_dir).crm)


def live_exclusion_funnel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down each month's deals into those booked as live facts and exclusions by reason."""
    return crm_quality.exclusion_funnel(Books(spark, data_dir).crm, run_date)


def nacv_product_mismatch(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the booked deals whose NACV is missing, zero or not the sum of their amounts."""
    return crm_quality.nacv_mismatches(Books(spark, data_dir).crm, run_date)


def fx_as_of_revaluation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Revalue non-USD deals at the latest valid rate as of close date to quantify FX errors."""
    return currency.as_of_revaluation(Books(spark, data_dir).crm, run_date)


def constant_currency_bookings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Restate won bookings at prior-year FX rates to separate growth from currency effects."""
    return currency.constant_currency(Books(spark, data_dir).crm, run_date)


def account_family_bookings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll accounts and their won bookings up to each ultimate parent company."""
    return customers.family_bookings(Books(spark, data_dir).crm, run_date)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by clustering accounts that share a key or name."""
    return identity.identity_clusters(Books(spark, data_dir).table("crm_accounts"))


def _resolve_period(
    start: date | None, end: date | None, run_date: date
) -> tuple[date, date]:
    start = start or month_start(run_date)
    return start, end or month_end(start)
