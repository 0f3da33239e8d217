"""Monthly time series. A series has at most one row per calendar month, which bounds its size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list

from closebook.functions.dates import month_range
from closebook.functions.sql import aliased_columns


def calendar_months(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one ``period`` row per month from ``start_date`` to ``end_date``, inclusive."""
    return spark.sql(f"SELECT explode({month_range(start_date, end_date)}) AS period")


def period_list(months: DataFrame) -> Column:
    """Return a scalar subquery that collects the periods in ``months`` into an array."""
    return months.agg(collect_list("period")).scalar()


def fill_months(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str], months: DataFrame
) -> DataFrame:
    """Reindex each series in ``totals`` to ``months``, filling missing measures with 0."""
    map_entry = f"struct(period, struct({', '.join(measures)}))"
    series = totals.groupBy(*keys).agg(
        *aliased_columns(known=f"map_from_entries(collect_list({map_entry}))")
    )
    dense = series.withColumn("periods", period_list(months)).selectExpr(
        *keys, "known", "explode(periods) AS period"
    )
    filled_measures = [
        f"coalesce(known[period].{name}, 0) AS {name}" for name in measures
    ]
    return dense.selectExpr(*keys, "period", *filled_measures)
