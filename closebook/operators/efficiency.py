"""Sales efficiency metrics: bookings relative to sales and marketing expense and headcount."""

from pyspark.sql import DataFrame

from closebook.functions.money import cents_sum, usd_sum
from closebook.functions.sql import aliased_columns, safe_divide
from closebook.operators.expenses import in_sales_and_marketing
from closebook.operators.frames import union_by_name


def sales_efficiency(
    bookings: DataFrame,
    expense: DataFrame,
    headcount: DataFrame,
    tree: DataFrame,
    months: DataFrame,
) -> DataFrame:
    """Compute won bookings per sales and marketing dollar and employee for each given month.

    The inputs provide ``total_acv_usd`` for won deals, ``expense_usd`` for sales and marketing, and
    ``headcount`` for all departments, by ``period`` at any grain. The trailing twelve-month (TTM)
    ratio is null unless all twelve months are in ``months``.
    """
    sm_headcount = in_sales_and_marketing(headcount, tree, spread_by="period, geo")
    combined = union_by_name(
        months.selectExpr("period", "true AS listed"),
        bookings.selectExpr("period", "total_acv_usd"),
        expense.selectExpr("period", "expense_usd"),
        sm_headcount.selectExpr("period", "headcount"),
    )
    monthly = combined.groupBy("period").agg(
        *aliased_columns(
            listed="any(listed)",
            acv=usd_sum("total_acv_usd"),
            expense=cents_sum("expense_usd"),
            heads="coalesce(sum(headcount), 0)",
        )
    )
    # Each month contributes to its own TTM window and to those of the next eleven months.
    exploded = monthly.filter("listed").selectExpr(
        "*", "explode(sequence(0, 11)) AS age"
    )
    ttm_windows = exploded.groupBy(
        *aliased_columns(period="add_months(period, age)")
    ).agg(
        *aliased_columns(
            won_acv_usd=usd_sum("acv", where="age = 0"),
            sm_expense_usd=cents_sum("expense", where="age = 0"),
            sm_headcount="max(IF(age = 0, heads, NULL))",
            trailing=f"IF(count(*) = 12, {safe_divide('sum(acv)', 'sum(expense)')}, NULL)",
        )
    )
    return ttm_windows.filter("sm_headcount IS NOT NULL").selectExpr(
        "period",
        "won_acv_usd",
        "sm_expense_usd",
        "sm_headcount",
        f"{safe_divide('won_acv_usd', 'sm_expense_usd')} AS acv_per_dollar",
        f"{safe_divide('won_acv_usd', 'sm_headcount')} AS acv_per_head",
        "trailing AS ttm_acv_per_dollar",
    )
