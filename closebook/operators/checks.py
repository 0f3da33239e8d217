"""Reconcile computed figures against those reported by other teams.

Every check has a non-null ``passed`` column. A figure present on only one side fails.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, trunc

from closebook.catalog import REPORTING_CURRENCY
from closebook.functions.dates import period_of
from closebook.functions.money import USD_TOTAL, cents_sum
from closebook.functions.sql import literal, literals, aliased_columns
from closebook.operators.frames import union_by_name
from closebook.operators.live import Crm, booked_deals, booked_totals
from closebook.operators.reports import filter_won
from closebook.operators.routing import Locks, approved_facts, in_locked_months
from closebook.operators.skew import lookup_join

TOLERANCE = Decimal("0.001")
EXACT = Decimal(0)


def reconcile(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Sum the ``actual`` and ``expected`` columns of two DataFrames by key and compare the sums.

    A key passes if the difference is within ``tolerance``, relative to the expected sum. Key
    matching is null-safe.
    """
    combined = union_by_name(
        actual.selectExpr(*keys, "actual"), expected.selectExpr(*keys, "expected")
    )
    sums = combined.groupBy(*keys).agg(
        *aliased_columns(
            actual=f"CAST(sum(actual) AS {USD_TOTAL})",
            expected=f"CAST(sum(expected) AS {USD_TOTAL})",
        )
    )
    return sums.selectExpr(
        "*",
        f"CAST(actual - expected AS {USD_TOTAL}) AS diff",
        _tolerance_check_sql(tolerance),
    )


def reported_metrics(figures: DataFrame, *metrics: str) -> DataFrame:
    """Return the non-null reported values of the given metrics as ``expected`` by ``period``."""
    reported = figures.filter(
        f"metric IN ({literals(metrics)}) AND reported_value IS NOT NULL"
    )
    period_sql = f"{period_of('report_month')} AS period"
    return reported.selectExpr(
        "metric", period_sql, "geo", "ucid", "reported_value AS expected"
    )


def acv_history(
    approved: DataFrame, figures: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile approved won bookings against Finance's metrics report, by month and geo."""
    return reconcile(
        _won_acv_as(approved, "actual"),
        reported_metrics(figures, "acv"),
        ["period", "geo"],
        tolerance,
    )


def reconcile_live_vs_flash(
    flash: DataFrame,
    crm: Crm,
    locks: Locks,
    run_date: date,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconcile live bookings against the approved upload for the latest locked month, by geo."""
    live = booked_totals(in_locked_months(crm, locks.latest()), run_date)
    approved = approved_facts(flash, locks.latest())
    return reconcile(
        _won_acv_as(live, "actual"),
        _won_acv_as(approved, "expected"),
        ["period", "geo"],
        tolerance,
    )


def arr_total(
    snapshot: DataFrame,
    balance_date: date | None,
    figures: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return one row comparing total ``arr`` on a balance date with that month's reported total."""
    date_col = lit(balance_date).cast("date")
    actual = snapshot.withColumnRenamed("arr", "actual")
    expected = reported_metrics(figures, "arr").filter(
        col("period") == trunc(date_col, "month")
    )
    return reconcile(actual, expected, [], tolerance).select(
        date_col.alias("balance_date"), "*"
    )


def reported_retention(figures: DataFrame) -> DataFrame:
    """Return the customer-level gross and net retention reported by Finance."""
    return reported_metrics(figures, "grr", "nrr").filter("ucid IS NOT NULL")


def reconcile_customer_retention(
    computed: DataFrame, figures: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile each customer's gross and net retention for the months that Finance reported."""
    reported = reported_retention(figures).withColumnRenamed("metric", "measure")
    actual = _filter_to_periods(reported, computed).unpivot(
        ["period", "ucid"], ["grr", "nrr"], "measure", "actual"
    )
    pairs = (
        union_by_name(actual, reported)
        .groupBy("period", "ucid", "measure")
        .agg(*aliased_columns(actual="max(actual)", expected="double(max(expected))"))
    )
    return pairs.selectExpr("*", _tolerance_check_sql(tolerance))


def headcount(counts: DataFrame, figures: DataFrame) -> DataFrame:
    """Check that month-end headcount by geo exactly matches the HR report in reported months."""
    reported = reported_metrics(figures, "headcount")
    active = _filter_to_periods(reported, counts).filter("headcount > 0")
    actual = active.withColumnRenamed("headcount", "actual")
    reconciled = reconcile(actual, reported, ["period", "geo"], EXACT)
    return reconciled.withColumn("actual", expr("bigint(actual)"))


def signed_off_arr(figures: DataFrame) -> DataFrame:
    """Return the signed-off ARR as ``expected`` by ``ucid`` and ``period``."""
    signed_off = (
        reported_metrics(figures, "watch_arr")
        .filter("ucid IS NOT NULL")
        .groupBy("ucid", "period")
    )
    return signed_off.agg(*aliased_columns(expected="max(expected)"))


def reconcile_watchlist(month_ends: DataFrame, signed_off: DataFrame) -> DataFrame:
    """Check that watchlist customers' month-end ``arr`` exactly matches ``signed_off_arr``."""
    keys = ["ucid", "period"]
    watchlist_arr = lookup_join(
        month_ends, signed_off, keys, "left_semi", ", ".join(month_ends.columns)
    )
    return reconcile(
        watchlist_arr.selectExpr("*", "coalesce(arr, 0) AS actual"),
        signed_off,
        keys,
        EXACT,
    )


def fx_coverage(
    crm: Crm, run_date: date, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Check that each foreign currency and month with booked deals has a single, positive rate."""
    deals = booked_deals(crm, run_date, start, end)
    foreign_deals = deals.filter(f"NOT currency <=> {literal(REPORTING_CURRENCY)}")
    required_rates = foreign_deals.groupBy("currency", "period").agg(
        *aliased_columns(n_deals="count(*)", native_total=cents_sum("native_total"))
    )
    available_rates = crm.rates.groupBy(
        "currency", *aliased_columns(period="start_date")
    ).agg(*aliased_columns(n_rates="count(*)", rate="max(rate)"))
    status_sql = """CASE
        WHEN n_rates IS NULL THEN 'missing'
        WHEN n_rates > 1 THEN 'duplicate'
        WHEN rate > 0 THEN 'ok'
        ELSE 'unusable'
    END"""
    coverage = required_rates.join(
        available_rates, ["currency", "period"], "left"
    ).selectExpr(
        *required_rates.columns,
        "coalesce(n_rates, 0) AS n_rates",
        f"{status_sql} AS status",
    )
    return coverage.selectExpr("*", "status = 'ok' AS passed")


def _filter_to_periods(reported: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(
        broadcast(reported.select("period").distinct()), "period", "left_semi"
    )


def _won_acv_as(facts: DataFrame, alias: str) -> DataFrame:
    return filter_won(facts).withColumnRenamed("total_acv_usd", alias)


def _tolerance_check_sql(tolerance: Decimal) -> str:
    return (
        f"(abs(actual - expected) <= {tolerance:f} * abs(expected)) IS TRUE AS passed"
    )
