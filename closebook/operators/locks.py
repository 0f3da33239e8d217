"""Determine the data source for each month.

An upload covers every month from its first fact to its last, including months with no rows. Each
month is locked to the latest upload that covers it, and all other months are read live from the
CRM.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from closebook.functions.dates import month_range, period_of
from closebook.functions.money import USD_TOTAL, usd_sum
from closebook.functions.sql import literal, aliased_columns
from closebook.operators.flash import with_fact_eom
from closebook.operators.frames import union_by_name
from closebook.operators.reports import with_period
from closebook.periods import month_start


def upload_coverage(staged_rows: DataFrame) -> DataFrame:
    """Return each staged upload's ``first_period`` and ``last_period``; null if it has no facts."""
    upload_periods = with_fact_eom(staged_rows).selectExpr(
        "upload_id", f"{period_of('kept_eom')} AS period"
    )
    return period_coverage(upload_periods)


def period_coverage(upload_periods: DataFrame) -> DataFrame:
    """Return the first and last ``period`` for each ``upload_id``."""
    return upload_periods.groupBy("upload_id").agg(
        *aliased_columns(first_period="min(period)", last_period="max(period)")
    )


def merge_coverage(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two coverage tables into one period range per upload. The merge is idempotent."""
    bounds = union_by_name(existing, incoming).selectExpr(
        "upload_id", "explode(array(first_period, last_period)) AS period"
    )
    return period_coverage(bounds)


def covered_months(coverage: DataFrame) -> DataFrame:
    """Explode coverage ranges into one row per upload and ``period``."""
    months_expr = month_range("first_period", "last_period")
    return coverage.selectExpr("upload_id", f"explode({months_expr}) AS period")


def locked_months(coverage: DataFrame) -> DataFrame:
    """Return each covered ``period`` with the ``upload_id`` it is locked to."""
    return (
        covered_months(coverage)
        .groupBy("period")
        .agg(*aliased_columns(upload_id="max(upload_id)"))
    )


def lock_table(coverage: DataFrame, run_date: date) -> DataFrame:
    """Return the source per month over a gapless range of all covered months and the open month."""
    open_month = literal(month_start(run_date))
    bounds = coverage.agg(
        *aliased_columns(
            first=f"least(min(first_period), {open_month})",
            last=f"greatest(max(last_period), {open_month})",
        )
    )
    month_spine = bounds.selectExpr(
        f"explode({month_range('first', 'last')}) AS period"
    )
    by_month = union_by_name(month_spine, covered_months(coverage)).groupBy("period")
    return by_month.agg(
        *aliased_columns(
            data_source="IF(count(upload_id) > 0, 'flash', 'live')",
            upload_id="max(upload_id)",
        )
    )


def lock_history(coverage: DataFrame) -> DataFrame:
    """Return a snapshot of the locks as of each upload: ``as_of_upload, period, upload_id``.

    A lock is valid from its upload's arrival until the next upload that covers the same month.
    """
    next_upload_expr = "lead(upload_id) OVER (PARTITION BY period ORDER BY upload_id)"
    lock_intervals = covered_months(coverage).selectExpr(
        "*", f"{next_upload_expr} AS successor"
    )
    upload_ids = coverage.agg(collect_list("upload_id")).scalar()
    as_of_uploads_expr = (
        "filter(uploads, u -> u >= upload_id AND (successor IS NULL OR u < successor))"
    )
    return lock_intervals.withColumn("uploads", upload_ids).selectExpr(
        f"explode({as_of_uploads_expr}) AS as_of_upload", "period", "upload_id"
    )


def restated_totals(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the upload's monthly row count and won bookings to each historical or current lock."""
    by_month = with_period(facts).groupBy("period", "upload_id")
    totals = by_month.agg(
        *aliased_columns(
            n_rows="count(*)", won=usd_sum("total_acv_usd", where="is_closed_won")
        )
    )
    return history.join(totals, ["period", "upload_id"], "left").selectExpr(
        *history.columns,
        "coalesce(n_rows, 0) AS n_rows",
        f"CAST(coalesce(won, 0) AS {USD_TOTAL}) AS won_acv_usd",
    )
