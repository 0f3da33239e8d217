"""Apply Finance's deal-level overrides to live facts until the month's workbook arrives.

Both inputs are decision logs keyed by ``opportunity_id`` with a ``decided_at`` timestamp:

* approved amounts contain ``approved_acv_usd``;
* overwrites contain any of ``OVERWRITABLE`` and ``excluded``.

A deal's latest entry in each log supersedes all earlier ones, and null fields fall back to the CRM
value, so logging an empty entry reverts a decision.
"""

from pyspark.sql import DataFrame

from closebook.catalog import AMOUNTS
from closebook.functions.cells import parse_text
from closebook.functions.dates import period_of
from closebook.functions.money import USD, row_total
from closebook.functions.sql import aliased_columns, build_select_list
from closebook.operators.frames import union_by_name
from closebook.operators.routing import Locks
from closebook.operators.skew import lookup_join
from closebook.sources.schemas import require_columns

OVERWRITABLE = ("geo", "segment", "fulfillment_channel", "new_vs_existing")


def latest_decisions(approved_amounts: DataFrame, overwrites: DataFrame) -> DataFrame:
    """Return the latest ``approved_usd``, ``approval_id`` and ``overwrite`` for each deal.

    Timestamp ties are broken by the highest ``decision_id``, or by the highest values if the log
    has no such column. Labels are trimmed, and blank labels are treated as null.
    """
    log_key = ["opportunity_id", "decided_at"]
    require_columns(
        approved_amounts, [*log_key, "approved_acv_usd"], "the approved amounts"
    )
    require_columns(overwrites, log_key, "the overwrites")
    label_exprs = {name: f"nullif({parse_text(name)}, '')" for name in OVERWRITABLE}
    column_types = {"decision_id": "BIGINT", "excluded": "BOOLEAN"} | dict.fromkeys(
        OVERWRITABLE, "STRING"
    )

    def build_entry_struct(log: DataFrame, fields: list[str]) -> str:
        defaults = {
            name: f"CAST(NULL AS {column_types[name]})"
            for name in column_types.keys() - log.columns
        }
        field_exprs = build_select_list(
            ["decided_at", "decision_id", *fields], label_exprs | defaults
        )
        return f"struct({', '.join(field_exprs)})"

    amount_struct = build_entry_struct(approved_amounts, ["approved_acv_usd"])
    overwrite_struct = build_entry_struct(overwrites, ["excluded", *OVERWRITABLE])
    logs = union_by_name(
        approved_amounts.selectExpr("opportunity_id", f"{amount_struct} AS amount"),
        overwrites.selectExpr("opportunity_id", f"{overwrite_struct} AS overwrite"),
    )
    return logs.groupBy("opportunity_id").agg(
        *aliased_columns(
            approved_usd="max(amount).approved_acv_usd",
            approval_id="max(amount).decision_id",
            overwrite="max(overwrite)",
        )
    )


def apply_overrides(facts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply Finance's decisions to live facts and add audit columns.

    An approved amount replaces the deal's total and is allocated pro rata across its amount
    columns, to the cent, so they still sum to the total. Amounts that sum to 0 cannot be prorated
    and are left unchanged. Excluded deals are kept with amounts of 0. A deal repeated by duplicate
    FX rates is deduplicated if its amount is overridden. ``crm_acv_usd`` is the original total,
    and ``overridden`` lists the fields that changed.
    """
    joined = facts.join(decisions, "opportunity_id", "left").selectExpr(
        "*",
        f"IF(overwrite.excluded, 0, CAST(approved_usd AS {USD})) AS target",
        f"{row_total()} AS base",
        "row_number() OVER (PARTITION BY opportunity_id ORDER BY fx_rate DESC) AS copy_no",
    )
    # Round the cumulative sums instead of each allocation, so the allocations sum to the target.
    cumulative_sums_expr = f"""aggregate(
        array({", ".join(AMOUNTS)}),
        array(CAST(0 AS {USD})),
        (sums, amount) -> array_append(sums, CAST(element_at(sums, -1) + amount AS {USD}))
    )"""
    prorate_expr = "IF(reached = base, target, round(reached * target / base, 2))"
    prorated_sums_expr = f"""CASE
        WHEN target = 0 THEN array_repeat(0, {len(AMOUNTS) + 1})
        WHEN target <> 0 AND base <> 0 THEN transform({cumulative_sums_expr}, reached -> {prorate_expr})
    END"""
    prorated = joined.filter("target IS NULL OR copy_no = 1").selectExpr(
        "*", f"{prorated_sums_expr} AS marks"
    )

    label_exprs = {name: f"coalesce(overwrite.{name}, {name})" for name in OVERWRITABLE}
    audited_exprs = {**label_exprs, "total_acv_usd": "coalesce(target, total_acv_usd)"}
    amount_exprs = {
        name: f"CAST(coalesce(marks[{index + 1}] - marks[{index}], {name}) AS {USD})"
        for index, name in enumerate(AMOUNTS)
    }
    nacv_exprs = {
        name: f"IF(overwrite.excluded, 0, {name})"
        for name in ("nacv_usd", "nacv_uplift_usd")
    }
    changed_fields = ", ".join(
        f"IF({audited_exprs[name]} <=> {name}, NULL, '{name}')"
        for name in audited_exprs
    )
    return prorated.selectExpr(
        *build_select_list(facts.columns, audited_exprs | amount_exprs | nacv_exprs),
        "total_acv_usd AS crm_acv_usd",
        "overwrite.excluded IS TRUE AS excluded",
        f"array_compact(array({changed_fields})) AS overridden",
    )


def unmatched_decisions(facts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return decisions that match no live fact and therefore have no effect."""
    return decisions.join(facts, "opportunity_id", "left_anti")


def check_settlement(
    decisions: DataFrame, deals: DataFrame, approved: DataFrame, locks: Locks
) -> DataFrame:
    """Reconcile each overridden field against the approved upload, for deals in locked months.

    Deals are matched to approved facts on close month and CRM key. An exclusion is "settled" if no
    rows match, and suppresses the deal's other fields. Any other field is "missing" if no rows
    match, and "settled" if all matching rows have the label or sum to the amount within a cent.
    Otherwise the status is "differs".
    """
    locked_deals = deals.filter(locks.covers("close_date")).selectExpr(
        "opportunity_id", "sfdc_opp_id", f"{period_of('close_date')} AS period"
    )
    common_label_exprs = {
        name: f"IF(count({name}) = count(*) AND min({name}) = max({name}), min({name}), NULL)"
        for name in OVERWRITABLE
    }
    join_keys = ["period", "sfdc_opp_id"]
    by_deal = approved.filter("sfdc_opp_id <> ''").groupBy(*join_keys)
    by_deal = by_deal.agg(
        *aliased_columns(
            n_rows="count(*)", total="sum(total_acv_usd)", **common_label_exprs
        )
    )
    overridden_deals = locked_deals.join(decisions, "opportunity_id")
    joined = lookup_join(
        overridden_deals, by_deal, join_keys, "left", spread_by="opportunity_id"
    )

    # Per field: the decision ID, whether the field is overridden, and whether the upload matches.
    field_checks = {
        "excluded": "overwrite.decision_id, overwrite.excluded, n_rows IS NULL",
        "total_acv_usd": "approval_id, approved_usd IS NOT NULL, abs(total - approved_usd) <= 0.01",
        **{
            name: f"overwrite.decision_id, overwrite.{name} IS NOT NULL, {name} = overwrite.{name}"
            for name in OVERWRITABLE
        },
    }
    stack_args = ", ".join(
        f"'{field}', {exprs}" for field, exprs in field_checks.items()
    )
    unpivoted = joined.selectExpr(
        "*",
        f"stack({len(field_checks)}, {stack_args}) AS (field, decision_id, is_set, agrees)",
    )
    status_expr = "CASE WHEN agrees THEN 'settled' WHEN n_rows IS NULL THEN 'missing' ELSE 'differs' END"
    active_overrides = unpivoted.filter(
        "is_set AND (field = 'excluded' OR overwrite.excluded IS NOT TRUE)"
    )
    return active_overrides.selectExpr(
        "opportunity_id",
        "field",
        "period",
        "decision_id",
        "coalesce(n_rows, 0) AS n_rows",
        f"{status_expr} AS status",
        "agrees IS TRUE AS passed",
    )
