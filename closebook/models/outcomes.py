"""Deal win probability and customer churn risk models."""

from datetime import date

from pyspark.sql import DataFrame

from closebook.catalog import PRODUCTS
from closebook.functions.dates import month_index
from closebook.functions.money import row_total
from closebook.functions.sql import literal, aliased_columns, build_select_list
from closebook.functions.stages import IS_LOST, IS_WON
from closebook.functions.text import normalize_label
from closebook.models.classifier import fit_and_score
from closebook.operators.live import with_account, with_total
from closebook.periods import month_start

CHURN_MONTHS = 6

_DEAL_FEATURES = {
    "deal_type": normalize_label("deal_type"),
    "lead_source": normalize_label("lead_source"),
    "booking_team": normalize_label("booking_team"),
    "currency": normalize_label("currency"),
    "geo": normalize_label("geo"),
    "tier": normalize_label("tier"),
    "via_reseller": "via_reseller IS TRUE",
    "size": "log10(1 + abs(native_total))",
    "direction": "string(sign(native_total))",
    "has_uplift": "uplift_total <> 0",
}

_CUSTOMER_FEATURES = {
    "geo": normalize_label("account.geo"),
    "tier": normalize_label("account.tier"),
    "size": "log10(arr)",
    "subscriptions": "ln(1 + n_subscriptions)",
    "products": "ln(1 + n_products)",
    "below_peak": "1 - double(arr) / double(recent_peak)",
    "has_shrunk": "arr < 0.9 * recent_peak",
    "has_grown": "arr > 1.1 * recent_low",
    "months_paying": "double(recent_months)",
}


def win_probability(
    deals: DataFrame, accounts: DataFrame, test_from: date
) -> DataFrame:
    """Predict the win probability of each non-deleted deal that has a close date.

    The model is trained on won and lost deals that close before ``test_from``. Later ones form the
    test set, and open deals are only scored.
    """
    labeled = with_total(
        deals.filter("is_deleted = false AND close_date IS NOT NULL")
    ).selectExpr(
        "*",
        f"{row_total([f'{product}_cpi' for product in PRODUCTS])} AS uplift_total",
        f"CASE WHEN {IS_WON} THEN true WHEN {IS_LOST} THEN false END AS won",
    )
    split = f"""CASE
        WHEN won IS NULL THEN 'score'
        WHEN close_date < {literal(test_from)} THEN 'train'
        ELSE 'test'
    END"""
    dataset = with_account(labeled, accounts, "left").selectExpr(
        "opportunity_id",
        f"{split} AS split",
        "won",
        *build_select_list(_DEAL_FEATURES, _DEAL_FEATURES),
    )
    return fit_and_score(dataset, "won", _DEAL_FEATURES)


def churn_risk(monthly_arr: DataFrame, accounts: DataFrame, month: date) -> DataFrame:
    """Predict the probability that a paying customer has no ARR six months later.

    Customers in ``month`` are scored, and those from six months earlier form the test set. To
    avoid leakage, the model is trained only on rows whose label was known by that test month, and
    features look only backward in time.
    """
    score_month, test_month, last_train_month = (
        literal(month_start(month, -step * CHURN_MONTHS)) for step in range(3)
    )
    window = "PARTITION BY ucid ORDER BY month_no"
    lookback = f"OVER ({window} RANGE {CHURN_MONTHS} PRECEDING)"
    horizon = f"OVER ({window} RANGE BETWEEN {CHURN_MONTHS} FOLLOWING AND {CHURN_MONTHS} FOLLOWING)"
    split = f"""CASE
        WHEN period = {score_month} THEN 'score'
        WHEN period = {test_month} THEN 'test'
        WHEN period <= {last_train_month} THEN 'train'
    END"""
    paying = monthly_arr.filter("arr > 0").selectExpr(
        "*", f"{month_index('period')} AS month_no"
    )
    labeled = paying.selectExpr(
        "*",
        f"{split} AS split",
        f"IF(period < {score_month}, count(*) {horizon} = 0, NULL) AS churned",
        f"max(arr) {lookback} AS recent_peak",
        f"min(arr) {lookback} AS recent_low",
        f"count(*) {lookback} AS recent_months",
    )
    first_accounts = accounts.groupBy("ucid").agg(
        *aliased_columns(account="min_by(struct(geo, tier), account_id)")
    )
    dataset = (
        labeled.filter("split IS NOT NULL")
        .join(first_accounts, "ucid", "left")
        .selectExpr(
            "period",
            "ucid",
            "split",
            "churned",
            *build_select_list(_CUSTOMER_FEATURES, _CUSTOMER_FEATURES),
        )
    )
    return fit_and_score(dataset, "churned", _CUSTOMER_FEATURES).filter(
        "split <> 'train'"
    )
