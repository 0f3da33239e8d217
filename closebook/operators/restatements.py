"""Deal-level differences between uploads, and between approved and live bookings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from closebook.functions.dates import period_of
from closebook.functions.money import USD_TOTAL, usd_sum
from closebook.functions.sql import aliased_columns
from closebook.operators.frames import union_by_name
from closebook.operators.live import Crm, booked_totals
from closebook.operators.locks import covered_months
from closebook.operators.reports import with_period, filter_won
from closebook.operators.routing import Locks, approved_facts, in_locked_months
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import materialize

AMOUNT_TOLERANCE = Decimal("0.01")

# Rows without a deal ID cannot be matched individually, so they are grouped under a null key.
_DEAL_ID = "IF(sfdc_opp_id <> '', sfdc_opp_id, NULL) AS sfdc_opp_id"


def live_flash_gaps(
    flash: DataFrame, crm: Crm, locks: Locks, run_date: date
) -> DataFrame:
    """Reconcile flash and live won amounts per locked month and deal, and classify each ``gap``."""
    facts_by_source = {
        "flash": approved_facts(flash, locks),
        "live": booked_totals(in_locked_months(crm, locks), run_date),
    }
    won_dfs = (
        filter_won(facts).selectExpr(
            "period", _DEAL_ID, f"total_acv_usd AS {source}_usd", f"geo AS {source}_geo"
        )
        for source, facts in facts_by_source.items()
    )
    deal_totals = (
        union_by_name(*won_dfs)
        .groupBy("period", "sfdc_opp_id")
        .agg(
            *aliased_columns(
                flash_usd="sum(flash_usd)",
                live_usd="sum(live_usd)",
                same_count="count(flash_usd) = count(live_usd)",
                same_geo="min(flash_geo) <=> min(live_geo)",
            )
        )
    )
    gap_expr = f"""CASE
        WHEN live_usd IS NULL THEN 'flash_only'
        WHEN flash_usd IS NULL THEN 'live_only'
        WHEN NOT same_count THEN 'row_count'
        WHEN NOT same_geo THEN 'geo'
        WHEN abs(live_usd - flash_usd) > {AMOUNT_TOLERANCE} THEN 'amount'
        ELSE 'match'
    END"""
    return deal_totals.selectExpr(
        "period",
        "sfdc_opp_id",
        "flash_usd",
        "live_usd",
        f"{_difference('live_usd', 'flash_usd')} AS diff",
        f"{gap_expr} AS gap",
    )


def upload_restatements(flash: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the won deals each upload added, removed or changed in previously reported months.

    Each fact is emitted as the new value for its own upload and as the old value for the next
    upload that covers its month, so all comparisons share a single pass over the facts.
    """
    upload_window = "OVER (PARTITION BY period ORDER BY upload_id)"
    adjacent_uploads = covered_months(coverage).selectExpr(
        "*",
        f"lag(upload_id) {upload_window} AS earlier",
        f"lead(upload_id) {upload_window} AS later",
    )
    facts = lookup_join(
        with_period(filter_won(flash)),
        materialize(adjacent_uploads),
        ["upload_id", "period"],
        "inner",
        "row_no",
    )
    stacked = facts.selectExpr(
        "period",
        _DEAL_ID,
        """stack(2,
            upload_id, earlier, NULL, total_acv_usd,
            later, upload_id, total_acv_usd, NULL
        ) AS (upload_id, previous_upload_id, old_usd, new_usd)""",
    )
    deal_totals = (
        stacked.dropna(subset=["upload_id", "previous_upload_id"])
        .groupBy("upload_id", "period", "sfdc_opp_id", "previous_upload_id")
        .agg(*aliased_columns(old_usd="sum(old_usd)", new_usd="sum(new_usd)"))
    )
    change_type_expr = """CASE
        WHEN old_usd IS NULL THEN 'added'
        WHEN new_usd IS NULL THEN 'removed'
        ELSE 'changed'
    END"""
    return deal_totals.filter("NOT old_usd <=> new_usd").selectExpr(
        "*",
        f"{_difference('new_usd', 'old_usd')} AS diff",
        f"{change_type_expr} AS change_type",
    )


def pending_outcomes(flash: DataFrame, unified: DataFrame) -> DataFrame:
    """Aggregate the deals each upload reported as pending by their current outcome."""
    pending = (
        flash.filter("is_closed_pending AND sfdc_opp_id <> ''")
        .groupBy("upload_id", "sfdc_opp_id")
        .agg(
            *aliased_columns(
                acv="sum(total_acv_usd)", reported_for=period_of("min(eom)")
            )
        )
    )
    current_status = (
        unified.filter("sfdc_opp_id <> ''")
        .groupBy("sfdc_opp_id")
        .agg(
            *aliased_columns(
                won_in="min(IF(is_closed_won, period, NULL))", still_listed="true"
            )
        )
    )
    outcome_expr = """CASE
        WHEN won_in > reported_for THEN 'won_later'
        WHEN won_in IS NOT NULL THEN 'won'
        WHEN still_listed THEN 'pending'
        ELSE 'dropped'
    END"""
    joined = pending.join(current_status, "sfdc_opp_id", "left")
    return joined.groupBy("upload_id", *aliased_columns(outcome=outcome_expr)).agg(
        *aliased_columns(n_deals="count(*)", pending_acv_usd=usd_sum("acv"))
    )


def _difference(left: str, right: str) -> str:
    return f"CAST(coalesce({left}, 0) - coalesce({right}, 0) AS {USD_TOTAL})"
