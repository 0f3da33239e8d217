"""Headcount by month and by reporting hierarchy.

An employee is active from the hire date through the termination date, inclusive. An employee
with a null hire date is never active.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from closebook.functions.dates import period_of
from closebook.functions.sql import literal, aliased_columns
from closebook.operators.descendants import count_descendants
from closebook.operators.series import period_list


def headcount_monthly(
    employees: DataFrame,
    months: DataFrame,
    group_keys: Sequence[str] = ("geo", "department"),
) -> DataFrame:
    """Compute month-end headcount, joiners and leavers for each ``period`` in ``months``.

    Employees are pre-aggregated by employment interval before intervals are exploded into months.
    """
    intervals = employees.selectExpr(
        *group_keys,
        f"{period_of('hire_date')} AS joined",
        f"{period_of('date_add(termination_date, 1)')} AS gone",
    ).filter("joined < gone OR (joined IS NOT NULL AND gone IS NULL)")
    interval_counts = intervals.groupBy(*group_keys, "joined", "gone").count()
    overlapping_periods = (
        "filter(periods, p -> p >= joined AND (gone IS NULL OR p <= gone))"
    )
    monthly_counts = interval_counts.withColumn(
        "periods", period_list(months)
    ).selectExpr(
        *group_keys,
        "joined",
        "gone",
        "count",
        f"explode({overlapping_periods}) AS period",
    )
    return monthly_counts.groupBy("period", *group_keys).agg(
        *aliased_columns(
            headcount="sum(IF(period = gone, 0, count))",
            joiners="sum(IF(period = joined, count, 0))",
            leavers="sum(IF(period = gone, count, 0))",
        )
    )


def manager_rollup(employees: DataFrame, as_of: date) -> DataFrame:
    """Count each manager's direct and total reports who are active on the given date."""
    date_literal = literal(as_of)
    is_active = f"hire_date <= {date_literal} AND (termination_date IS NULL OR termination_date >= {date_literal})"
    nodes = employees.selectExpr(
        "employee_id AS id", "manager_id AS parent", f"({is_active}) IS TRUE AS counted"
    )
    return count_descendants(nodes).selectExpr(
        "id AS employee_id",
        "direct AS direct_reports",
        "total AS total_reports",
        "int(depth)",
    )
