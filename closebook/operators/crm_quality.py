"""Data quality checks for CRM issues that drop, duplicate or misstate deals in live bookings."""

from datetime import date

from pyspark.sql import DataFrame

from closebook.functions.dates import period_of
from closebook.functions.money import CENTS_TOTAL
from closebook.functions.sql import literal, aliased_columns
from closebook.functions.stages import IS_BOOKED
from closebook.operators.frames import union_by_name
from closebook.operators.live import Crm, booked_deals, first_period_nacv
from closebook.operators.skew import lookup_join
from closebook.periods import horizon


def integrity_check(crm: Crm) -> DataFrame:
    """Return one row per integrity check, with the counts of checked and failed rows.

    Rows are aggregated by key before joining to avoid data skew.
    """
    deals, accounts = crm.deals, crm.accounts
    by_account = (
        deals.groupBy("account_id")
        .count()
        .join(_account_keys(accounts), "account_id", "left")
    )
    schedule_stats = crm.schedule.groupBy("opportunity_id").agg(
        *aliased_columns(n_lines="count(*)", has_first_period="any(period_number = 1)")
    )
    by_deal = deals.selectExpr(
        "opportunity_id", "close_date", "is_deleted", "1 AS n_deals"
    ).join(schedule_stats, "opportunity_id", "full")
    by_ucid = accounts.groupBy("ucid").agg(
        *aliased_columns(count="count(*)", with_geo="count(geo)")
    )
    return union_by_name(
        _summarize_checks(
            by_account, deal_without_account=("count", "IF(has_account, 0, count)")
        ),
        _summarize_checks(
            by_deal,
            deal_without_close_date=("n_deals", "IF(close_date IS NULL, n_deals, 0)"),
            deal_without_delete_flag=("n_deals", "IF(is_deleted IS NULL, n_deals, 0)"),
            deal_without_nacv=("n_deals", "IF(has_first_period, 0, n_deals)"),
            nacv_without_deal=("n_lines", "IF(n_deals IS NULL, n_lines, 0)"),
        ),
        _summarize_checks(
            deals.groupBy("uoid").count(),
            deal_shares_uoid=("count", _duplicate_count_sql("uoid")),
        ),
        _summarize_checks(
            by_ucid,
            account_without_geo=("count", "count - with_geo"),
            account_shares_ucid=("count", _duplicate_count_sql("ucid")),
        ),
    )


def exclusion_funnel(crm: Crm, run_date: date) -> DataFrame:
    """Count each deal once by close month and outcome: booked, or its first exclusion reason."""
    outcome_sql = f"""CASE
        WHEN NOT {IS_BOOKED} THEN 'not_closed'
        WHEN is_deleted THEN 'deleted'
        WHEN is_deleted IS NULL THEN 'no_delete_flag'
        WHEN close_date IS NULL THEN 'no_close_date'
        WHEN close_date > {literal(horizon(run_date))} THEN 'beyond_horizon'
        WHEN has_account IS NULL THEN 'no_account'
        ELSE 'booked'
    END"""
    deals = lookup_join(
        crm.deals, _account_keys(crm.accounts), ["account_id"], "left", "opportunity_id"
    )
    classified = deals.selectExpr(
        f"{period_of('close_date')} AS period", f"{outcome_sql} AS outcome"
    )
    return classified.groupBy("period", "outcome").agg(
        *aliased_columns(n_deals="count(*)")
    )


def nacv_mismatches(crm: Crm, run_date: date) -> DataFrame:
    """Return booked deals whose scheduled NACV differs from their total, with the mismatch type."""
    problem_sql = """CASE
        WHEN n_rows IS NULL THEN 'no_schedule'
        WHEN coalesce(nacv, 0) = 0 THEN 'zero_nacv'
        ELSE 'differs'
    END"""
    scheduled_nacv = first_period_nacv(crm.schedule)
    deals = booked_deals(crm, run_date).join(scheduled_nacv, "opportunity_id", "left")
    return deals.filter("coalesce(nacv, 0) <> native_total").selectExpr(
        "opportunity_id",
        "uoid",
        "close_date",
        "currency",
        "nacv",
        f"CAST(native_total AS {CENTS_TOTAL}) AS native_total",
        f"CAST(coalesce(nacv, 0) - native_total AS {CENTS_TOTAL}) AS diff",
        f"{problem_sql} AS problem",
    )


def _account_keys(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("account_id", "true AS has_account")


def _duplicate_count_sql(key: str) -> str:
    return f"IF({key} IS NOT NULL AND count > 1, count, 0)"


def _summarize_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check by summing its ``(checked, failed)`` SQL count expressions."""
    result_structs = (
        f"named_struct('check_name', '{name}', 'n_checked', coalesce(sum({checked}), 0),"
        f" 'n_failed', coalesce(sum({failed}), 0))"
        for name, (checked, failed) in checks.items()
    )
    return df.agg(
        *aliased_columns(results=f"array({', '.join(result_structs)})")
    ).selectExpr("inline(results)")
