"""Compute the impact of CRM edits on open-month totals and locked months."""

from datetime import date

from pyspark.sql import DataFrame

from closebook.functions.money import CENTS_TOTAL, usd_sum
from closebook.functions.sql import aliased_columns
from closebook.operators.live import Crm, booked_totals, with_total
from closebook.operators.routing import Locks
from closebook.operators.skew import lookup_join
from closebook.periods import month_end, month_start


def open_month_bookings(crm: Crm, run_date: date, sign: str = "1") -> DataFrame:
    """Aggregate won and pending row counts and amounts by geo for the run date's month.

    Deals for which the SQL expression ``sign`` is -1 are subtracted instead of added.
    """
    facts = booked_totals(crm, run_date, month_start(run_date), month_end(run_date))
    return facts.groupBy("geo").agg(
        *aliased_columns(
            won_rows=f"sum(IF(is_closed_won, {sign}, 0))",
            pending_rows=f"sum(IF(is_closed_won, 0, {sign}))",
            won_acv_usd=usd_sum(f"{sign} * total_acv_usd", where="is_closed_won"),
            pending_acv_usd=usd_sum(
                f"{sign} * total_acv_usd", where="NOT is_closed_won"
            ),
        )
    )


def locked_period_edits(
    changes: DataFrame, extract: DataFrame, locks: Locks
) -> DataFrame:
    """Return the distinct edits whose old or new close date falls in a locked month.

    Each edit is compared with the extracted row. Edits older than that row are ignored.
    """
    edits = with_total(changes)
    baseline = with_total(extract).selectExpr(
        "opportunity_id", "struct(modified_at, period, stage, native_total) AS old"
    )
    joined = lookup_join(
        edits, baseline, ["opportunity_id"], "left", spread_by="change_id"
    )
    current_edits = joined.filter("(modified_at < old.modified_at) IS NOT TRUE")
    locked_edits = current_edits.filter(
        f"{locks.covers('period')} OR {locks.covers('old.period')}"
    )
    return locked_edits.selectExpr(
        "change_id",
        "opportunity_id",
        "old.period AS old_period",
        "period AS new_period",
        "old.stage AS old_stage",
        "stage AS new_stage",
        "is_deleted",
        f"CAST(native_total - coalesce(old.native_total, 0) AS {CENTS_TOTAL}) AS native_change",
    ).distinct()
