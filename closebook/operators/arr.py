"""Annual recurring revenue (ARR). Balances are computed upstream and only aggregated here.

``months`` is the output of ``balance_months``, and ``monthly_arr`` that of
``customer_monthly_arr``. A customer has at most one ``monthly_arr`` row per calendar month,
regardless of its subscription count, so per-customer window partitions are small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from closebook.functions.dates import month_index, period_of
from closebook.functions.money import CENTS_TOTAL, cents_sum
from closebook.functions.sql import literal, aliased_columns, safe_divide
from closebook.operators.ordering import with_running_aggregates
from closebook.operators.series import fill_months
from closebook.session import partitions_for

# Maps each customer size band to its minimum ARR (inclusive).
SIZE_BANDS = {"1m_plus": 1_000_000, "100k_to_1m": 100_000, "under_100k": 0}


def latest_balance_date(balances: DataFrame) -> date | None:
    """Return the latest ``balance_date``, or None for an empty table."""
    return balances.agg(F.max("balance_date")).first()[0]


def latest_balances(balances: DataFrame) -> DataFrame:
    """Return the rows for the latest balance date.

    The date is collected first and then applied as a literal filter, so that the scan prunes the
    partitions, files and row groups of every other date.
    """
    latest_date = lit(latest_balance_date(balances)).cast("date")
    return balances.filter(col("balance_date") == latest_date).selectExpr(
        "ucid", "balance_date", "subscription_id", "product", "geo", "arr"
    )


def delivery_totals(balances: DataFrame) -> DataFrame:
    """Total the rows, customers, null amounts and ARR per balance date for source reconciliation."""
    return balances.groupBy("balance_date").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_customers="count(DISTINCT ucid)",
            n_null_arr="count_if(arr IS NULL)",
            total_arr=cents_sum("arr"),
        )
    )


def balance_months(balances: DataFrame) -> DataFrame:
    """Return the last ``balance_date`` of each ``period``; at most one row per calendar month."""
    by_month = balances.groupBy(*aliased_columns(period=period_of("balance_date")))
    return by_month.agg(*aliased_columns(balance_date="max(balance_date)"))


def months_from_dates(spark: SparkSession, balance_dates: Sequence[date]) -> DataFrame:
    """Build the equivalent of ``balance_months`` from known dates, one per month."""
    values = ", ".join(f"({literal(day)})" for day in balance_dates) or "(date(NULL))"
    days = spark.sql(f"VALUES {values} AS days(balance_date)").dropna()
    return days.selectExpr(f"{period_of('balance_date')} AS period", "balance_date")


def month_end_balances(balances: DataFrame, months: DataFrame) -> DataFrame:
    """Return the rows for each month's last balance date, with their ``period``."""
    return balances.join(broadcast(months), "balance_date")


def customer_monthly_arr(balances: DataFrame, months: DataFrame) -> DataFrame:
    """Compute net ARR and the counts of paid subscriptions and products per month and customer.

    Balances are shuffled once, with a partition count that scales with their size. Distinct values
    are counted over sorted windows, because two ``count(DISTINCT)`` would expand every row to three.
    """

    def is_first_occurrence(column: str) -> str:
        previous = f"lag({column}) OVER (PARTITION BY period, ucid ORDER BY {column})"
        return f"{column} IS NOT NULL AND {column} IS DISTINCT FROM {previous}"

    customer_balances = (
        month_end_balances(balances, months)
        .filter("ucid IS NOT NULL")
        .selectExpr(
            "period",
            "ucid",
            "arr",
            "IF(arr > 0, subscription_id, NULL) AS paid_subscription",
            "IF(arr > 0, product, NULL) AS paid_product",
        )
    )
    flagged = customer_balances.repartition(
        partitions_for(balances), "period", "ucid"
    ).selectExpr(
        "*",
        f"{is_first_occurrence('paid_subscription')} AS first_of_subscription",
        f"{is_first_occurrence('paid_product')} AS first_of_product",
    )
    return flagged.groupBy("period", "ucid").agg(
        *aliased_columns(
            arr=cents_sum("arr"),
            n_subscriptions="count_if(first_of_subscription)",
            n_products="count_if(first_of_product)",
        )
    )


def arr_walk(monthly_arr: DataFrame, months: DataFrame) -> DataFrame:
    """Compute the monthly waterfall from opening to closing ARR. A negative balance counts as 0."""
    customer_window = "OVER (PARTITION BY ucid ORDER BY period)"
    history = monthly_arr.filter("arr > 0").selectExpr(
        "period",
        "arr",
        f"lag(period) {customer_window} AS seen_before",
        f"lag(arr) {customer_window} AS arr_before",
        f"lead(period) {customer_window} AS seen_next",
    )
    # Emit one movement per paying month, plus a churn movement if the next month is missing.
    movements = history.selectExpr("""stack(2,
            period, IF(seen_before = add_months(period, -1), arr_before, 0), arr, seen_before,
            add_months(period, 1), IF(seen_next = add_months(period, 1), 0, arr), NULL, NULL
        ) AS (period, opening, closing, seen_before)""")
    aggregations = {
        "opening_arr": cents_sum("opening"),
        "new_arr": cents_sum("closing", where="opening = 0 AND seen_before IS NULL"),
        "returning_arr": cents_sum(
            "closing", where="opening = 0 AND seen_before IS NOT NULL"
        ),
        "expansion_arr": cents_sum(
            "closing - opening", where="opening > 0 AND closing > opening"
        ),
        "contraction_arr": cents_sum("closing - opening", where="closing < opening"),
        "churn_arr": cents_sum("-opening", where="closing IS NULL"),
        "closing_arr": cents_sum("closing"),
    }
    totals = movements.groupBy("period").agg(*aliased_columns(**aggregations))
    next_months = months.selectExpr("add_months(period, 1) AS period")
    months_with_opening = months.join(next_months, "period", "left_semi")
    return months_with_opening.join(totals, "period", "left").selectExpr(
        "period", *(f"coalesce({name}, 0) AS {name}" for name in aggregations)
    )


def arr_momentum(balances: DataFrame, months: DataFrame) -> DataFrame:
    """Compute ARR by month, geo and product, with month-over-month and year-over-year changes."""
    grouped = month_end_balances(balances, months).groupBy("geo", "product", "period")
    totals = grouped.agg(*aliased_columns(arr=cents_sum("arr")))
    dense = fill_months(totals, ["geo", "product"], ["arr"], months)

    def lag_arr(lag: int) -> str:
        return f"""max(arr) OVER (PARTITION BY geo, product ORDER BY month_no
                                  RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING)"""

    with_lags = dense.selectExpr(
        "*", f"{month_index('period')} AS month_no"
    ).selectExpr("*", f"{lag_arr(1)} AS month_ago", f"{lag_arr(12)} AS year_ago")
    return with_lags.selectExpr(
        "period",
        "geo",
        "product",
        "arr",
        f"CAST(arr - month_ago AS {CENTS_TOTAL}) AS month_change",
        f"CAST(arr - year_ago AS {CENTS_TOTAL}) AS year_change",
        f"{safe_divide('arr - year_ago', 'year_ago')} AS year_growth",
    )


def arr_cohorts(monthly_arr: DataFrame, months: DataFrame) -> DataFrame:
    """Compute monthly customer and ARR retention for cohorts defined by first paying month."""
    members = monthly_arr.filter("arr > 0").selectExpr(
        "period", "arr", "min(period) OVER (PARTITION BY ucid) AS cohort"
    )
    totals = members.groupBy("cohort", "period").agg(
        *aliased_columns(n_customers="count(*)", arr=cents_sum("arr"))
    )
    dense = fill_months(totals, ["cohort"], ["n_customers", "arr"], months)
    initial_arr = "max(IF(period = cohort, arr, NULL)) OVER (PARTITION BY cohort)"
    return dense.filter("period >= cohort").selectExpr(
        "cohort",
        "period",
        f"{month_index('period')} - {month_index('cohort')} AS age_months",
        "n_customers",
        "arr",
        f"double(arr) / double({initial_arr}) AS arr_index",
    )


def customer_bands(monthly_arr: DataFrame) -> DataFrame:
    """Aggregate paying customers by month and size band.

    Returns the customer count, total ARR, exact median ARR and multi-product customer count.
    """
    cases = " ".join(
        f"WHEN arr >= {min_arr} THEN '{band}'" for band, min_arr in SIZE_BANDS.items()
    )
    banded = monthly_arr.filter("arr > 0").selectExpr(
        "period", f"CASE {cases} END AS band", "arr", "ucid", "n_products"
    )
    ranked = with_running_aggregates(
        banded, ["period", "band"], ["arr", "ucid"], n=("sum", "1")
    )
    is_median_row = "n_before IN ((n_overall - 1) DIV 2, n_overall DIV 2)"
    return ranked.groupBy("period", "band").agg(
        *aliased_columns(
            n_customers="count(*)",
            arr=cents_sum("arr"),
            median_arr=f"double(avg(IF({is_median_row}, arr, NULL)))",
            n_multi_product="count_if(n_products >= 2)",
        )
    )
