"""Queries on the unified facts: approved history for locked months, live CRM data for the rest.

Uploads already ingested into ``store`` (or ``output``, for queries that write) are read from that
location along with their period locks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.jobs.close import write_unified_facts
from closebook.operators import customers, mappings, reports, restatements, sampling
from closebook.periods import RUN_DATE, last_closed_month
from closebook.sources.store import Store


def unified_facts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write a deal-level fact table in which each month comes from exactly one source."""
    with Store(spark, output).commit() as transaction:
        return write_unified_facts(
            transaction, Books(spark, data_dir, run_date, output)
        )


def acv_by_geo(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    include_pending: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Report won bookings by month and geo."""
    facts = Books(spark, data_dir, run_date, store).unified_facts
    return reports.acv_by_geo(facts, include_pending)


def acv_by_product(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    include_pending: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Report won bookings by month and product, split into sales-led and price uplift."""
    facts = Books(spark, data_dir, run_date, store).unified_facts
    return reports.acv_by_product(facts, include_pending)


def acv_by_new_existing(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    include_pending: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Report won bookings by month and geo, split between new and existing customers."""
    facts = Books(spark, data_dir, run_date, store).unified_facts
    return reports.acv_by_new_existing(facts, include_pending)


def product_ranking(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    include_pending: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Rank products by won bookings across all months."""
    monthly_acv = acv_by_product(spark, data_dir, run_date, include_pending, store)
    return reports.product_ranking(monthly_acv)


def acv_with_pending(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Report the outlook of won and pending bookings by month and geo."""
    return reports.acv_with_pending(
        Books(spark, data_dir, run_date, store).unified_facts
    )


def acv_subtotals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Precompute monthly bookings for every combination of geo, class, segment and channel."""
    return reports.acv_subtotals(Books(spark, data_dir, run_date, store).unified_facts)


def acv_period_trends(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Report quarter-to-date, year-to-date, trailing and year-on-year bookings by geo."""
    return reports.period_trends(acv_by_geo(spark, data_dir, run_date, store=store))


def top_deals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    count: int = 10,
    store: str | None = None,
) -> DataFrame:
    """List the largest won deals per month and geo."""
    return reports.top_deals(
        Books(spark, data_dir, run_date, store).unified_facts, count
    )


def acv_by_product_family(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Roll product bookings up to product families by quarter."""
    books = Books(spark, data_dir, run_date, store)
    product_acv = reports.acv_by_product(books.unified_facts)
    return mappings.acv_by_product_family(product_acv, books.table("dimension_maps"))


def acv_by_booking_team(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Attribute monthly won bookings to sales team groups."""
    books = Books(spark, data_dir, run_date, store)
    dimension_maps = books.table("dimension_maps")
    return mappings.acv_by_booking_team(
        books.unified_facts, books.crm.deals, dimension_maps
    )


def deal_product_lines(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the facts in long format, with one row per deal, product and amount type."""
    product_lines = reports.product_lines(
        Books(spark, data_dir, run_date, output).unified_facts
    )
    return Store(spark, output).write_table("deal_product_lines", product_lines)


def live_flash_deal_gaps(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Explain deal-level differences between live and approved bookings in locked months."""
    books = Books(spark, data_dir, store=store)
    return restatements.live_flash_gaps(
        books.flash_facts, books.crm, books.locks, run_date
    )


def pending_deal_outcomes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Report each upload's pending bookings by outcome: won, slipped, still pending or dropped."""
    books = Books(spark, data_dir, run_date, store)
    return restatements.pending_outcomes(books.flash_facts, books.unified_facts)


def customer_concentration(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Rank all customers by bookings in the last twelve closed months, with share of total."""
    facts = Books(spark, data_dir, run_date, store).unified_facts
    return customers.concentration(facts, last_closed_month(run_date))


def product_attach_rates(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Measure cross-selling: how often customers who own one product also own another."""
    return customers.attach_rates(Books(spark, data_dir, run_date, store).unified_facts)


def approx_deal_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    store: str | None = None,
) -> DataFrame:
    """Estimate deal size quantiles by quarter and geo."""
    return sampling.deal_size_quantiles(
        Books(spark, data_dir, run_date, store).unified_facts
    )


def approx_buying_customers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write customer sketches by month and geo, and estimate monthly and trailing-year buyers."""
    sketches = sampling.customer_sketches(
        Books(spark, data_dir, run_date, output).unified_facts
    )
    stored_sketches = Store(spark, output).write_table("customer_sketches", sketches)
    return sampling.buying_customers(stored_sketches)
