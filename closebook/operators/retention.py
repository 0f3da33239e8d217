"""Rolling twelve-month revenue retention: gross (GRR) excludes expansion; net (NRR) includes it."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from closebook.functions.money import cents_sum
from closebook.functions.sql import aliased_columns
from closebook.periods import month_start

WINDOW_MONTHS = 12


def customer_retention(monthly_arr: DataFrame, months: DataFrame) -> DataFrame:
    """Compute GRR and NRR in the given months for each customer with positive prior-year ARR."""
    stacked = monthly_arr.filter("arr > 0").selectExpr(
        "ucid",
        f"""stack(2,
            add_months(period, {WINDOW_MONTHS}), arr, NULL,
            period, NULL, arr
        ) AS (period, prior_arr, current_arr)""",
    )
    filtered = stacked.join(broadcast(months), "period", "left_semi")
    customer_arr = filtered.groupBy("period", "ucid").agg(
        *aliased_columns(
            prior_arr="max(prior_arr)", current_arr="coalesce(max(current_arr), 0)"
        )
    )
    nrr_expr = "double(current_arr) / double(prior_arr)"
    return customer_arr.filter("prior_arr IS NOT NULL").selectExpr(
        "*", f"least({nrr_expr}, 1D) AS grr", f"{nrr_expr} AS nrr"
    )


def required_balance_dates(
    balance_dates: Iterable[date], periods: Iterable[date]
) -> list[date]:
    """Return the balance dates needed to compute retention for the given periods."""
    months = {
        month_start(period, offset)
        for period in periods
        for offset in (0, -WINDOW_MONTHS)
    }
    return [day for day in balance_dates if month_start(day) in months]


def affected_periods(balance_dates: Iterable[date]) -> list[date]:
    """Return the periods whose retention depends on the given balance dates."""
    months = {
        month_start(day, offset)
        for day in balance_dates
        for offset in (0, WINDOW_MONTHS)
    }
    return sorted(months)


def retention_trend(retention: DataFrame) -> DataFrame:
    """Compute company-wide revenue-weighted GRR and NRR, plus logo retention, by month."""
    return retention.groupBy("period").agg(
        *aliased_columns(
            n_customers="count(*)",
            prior_arr=cents_sum("prior_arr"),
            grr="double(sum(least(current_arr, prior_arr))) / double(sum(prior_arr))",
            nrr="double(sum(current_arr)) / double(sum(prior_arr))",
            logo_retention="count_if(current_arr > 0) / count(*)",
        )
    )
