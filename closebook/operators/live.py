"""Build bookings facts from CRM deals, accounts, contract schedules and monthly FX rates."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from closebook.catalog import (
    AMOUNTS,
    CONTROL_PRODUCTS,
    ENTERPRISE_TIERS,
    FACT_COLUMNS,
    FX_COLUMNS,
    NEW_CUSTOMER_DEAL_TYPES,
    PARTNER_LEAD_FRAGMENT,
    RESELLER_CHANNEL,
    get_amount_columns,
)
from closebook.functions.dates import period_of
from closebook.functions.money import RATE, row_total, to_usd
from closebook.functions.sql import literal, aliased_columns, build_select_list
from closebook.functions.stages import IS_BOOKED, IS_PENDING, IS_WON
from closebook.functions.text import is_label, contains_ignore_case
from closebook.operators.bloom import bloom_semi_join
from closebook.operators.skew import HotKeyProvider, lookup_join, lazy_hot_keys
from closebook.periods import horizon
from closebook.session import fits_broadcast
from closebook.sources.scratch import Materializer

_LABELS = {
    "is_closed_won": IS_WON,
    "is_closed_pending": IS_PENDING,
    "enterprise_flag": f"IF({is_label('tier', ENTERPRISE_TIERS)}, 'Enterprise', 'Non-Enterprise')",
    # A deal that consists only of a price uplift does not count as new business.
    "segment": "IF(uplift > 0 AND coalesce(nacv, 0) IN (0, uplift), 'CPI', 'Core')",
    "fulfillment_channel": f"""CASE
        WHEN via_reseller THEN {literal(RESELLER_CHANNEL)}
        WHEN {contains_ignore_case("lead_source", PARTNER_LEAD_FRAGMENT)} THEN 'Partner'
        ELSE 'Direct'
    END""",
    "new_vs_existing": f"IF({is_label('deal_type', NEW_CUSTOMER_DEAL_TYPES)}, 'New', 'Existing')",
}

_CONVERTED = {
    "native_currency": "currency",
    "fx_rate": "fx_rate",
    "nacv_usd": to_usd("nacv", "divisor"),
    "nacv_uplift_usd": to_usd("uplift", "divisor"),
    # Rounded once, so it may differ by cents from the sum of the rounded amounts.
    "total_acv_usd": to_usd("native_total", "divisor"),
    **{amount: to_usd(amount, "divisor") for amount in AMOUNTS},
}


@dataclass(frozen=True)
class Crm:
    """The four CRM tables, from any source, and an optional provider of hot account keys."""

    deals: DataFrame
    accounts: DataFrame
    schedule: DataFrame
    rates: DataFrame
    hot_accounts: HotKeyProvider | None = None

    def with_deals(self, deals: DataFrame) -> "Crm":
        """Return a copy with the deals table replaced."""
        return replace(self, deals=deals)

    def narrowed_to(self, deals: DataFrame) -> "Crm":
        """Return a copy scoped to a batch of updated deals.

        If the accounts table is too large to broadcast, it is prefiltered to the batch at scan
        time to avoid shuffling the whole table.
        """
        return Crm(
            deals,
            _prefilter_for_join(self.accounts, deals, "account_id"),
            self.schedule,
            self.rates,
        )


def first_period_nacv(schedule: DataFrame) -> DataFrame:
    """Return each deal's maximum first-period NACV and uplift, aggregated independently."""
    first_period = schedule.filter("period_number = 1 AND opportunity_id IS NOT NULL")
    return first_period.groupBy("opportunity_id").agg(
        *aliased_columns(nacv="max(nacv)", uplift="max(uplift)", n_rows="count(*)")
    )


def with_total(deals: DataFrame) -> DataFrame:
    """Add the close month as ``period`` and the sum of all amounts as ``native_total``.

    Apply this before any join, so that queries needing only the total shuffle one amount column.
    The input is returned unchanged if it already has both columns.
    """
    if {"period", "native_total"} <= set(deals.columns):
        return deals
    return deals.selectExpr(
        "*", f"{period_of('close_date')} AS period", f"{row_total()} AS native_total"
    )


def with_account(
    deals: DataFrame,
    accounts: DataFrame,
    how: str = "inner",
    hot: HotKeyProvider | None = None,
) -> DataFrame:
    """Add the current customer key, name, geo and tier of each deal's account."""
    account_lookup = accounts.selectExpr(
        "account_id", "ucid", "account_name", "geo", "tier"
    )
    return lookup_join(
        deals, account_lookup, ["account_id"], how, "opportunity_id", hot
    )


def with_nacv(deals: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add native-currency ``nacv`` and ``uplift``. Spark prunes the join if neither is used."""
    return deals.join(
        first_period_nacv(schedule).drop("n_rows"), "opportunity_id", "left"
    )


def with_rate(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``fx_rate`` starting on the first day of ``period`` and the conversion ``divisor``.

    This follows the rules used to reconcile Finance's figures, including their known flaws: a
    missing or zero rate converts at 1, and two rates for one month duplicate the deal.
    ``checks.fx_coverage`` reports both cases.
    """
    monthly_rates = rates.selectExpr("currency", "start_date AS period", "rate")
    joined = lookup_join(
        deals, monthly_rates, ["currency", "period"], "left", spread_by="opportunity_id"
    )
    return joined.selectExpr(
        "*",
        f"CAST(coalesce(rate, 1) AS {RATE}) AS fx_rate",
        f"CAST(IF(rate <> 0, rate, 1) AS {RATE}) AS divisor",
    )


def booked_deals(
    crm: Crm, run_date: date, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row per won or pending deal, with its account, ``period`` and ``native_total``.

    The close date must be within the optional ``start`` and ``end`` and the run date's horizon.
    Deals that are deleted, have a null delete flag or have no matching account are excluded.
    """
    booked = with_total(_filter_booked(crm.deals, run_date, start, end))
    return with_account(booked, crm.accounts, hot=crm.hot_accounts)


def booked_totals(
    crm: Crm, run_date: date, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return booked deals at ``live_facts`` grain, with ``is_closed_won`` and ``total_acv_usd``."""
    deals_with_rates = with_rate(booked_deals(crm, run_date, start, end), crm.rates)
    derived_exprs = build_select_list(
        ["is_closed_won", "total_acv_usd"], _LABELS | _CONVERTED
    )
    return deals_with_rates.selectExpr("*", *derived_exprs)


def live_facts(
    crm: Crm, run_date: date, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return booked deals as classified facts in USD, one row per deal and matching rate."""
    deals_with_rates = with_rate(booked_deals(crm, run_date, start, end), crm.rates)
    derived_exprs = (
        _LABELS | _CONVERTED | {"eom": "last_day(close_date)", "data_source": "'live'"}
    )
    columns = ["period", "opportunity_id", *FACT_COLUMNS, *FX_COLUMNS]
    schedule = _prefilter_for_join(
        crm.schedule, _filter_booked(crm.deals, run_date, start, end), "opportunity_id"
    )
    return with_nacv(deals_with_rates, schedule).selectExpr(
        build_select_list(columns, derived_exprs)
    )


def materialize_booked(crm: Crm, run_date: date, materializer: Materializer) -> Crm:
    """Return a ``Crm`` with deals and schedule pruned to what live facts need and materialized.

    A job that reads booked deals several times then scans each source table only once.
    """
    booked = _filter_booked(crm.deals, run_date, None, None)
    deals = materializer(booked.drop("booking_team", "created_at", "modified_at"))
    schedule = materializer(
        _prefilter_for_join(crm.schedule, deals, "opportunity_id").filter(
            "period_number = 1"
        )
    )
    return Crm(
        deals, crm.accounts, schedule, crm.rates, lazy_hot_keys(deals, ["account_id"])
    )


def sort_for_listing(facts: DataFrame) -> DataFrame:
    """Sort facts for display by close date descending, then by deal key.

    The deal ID breaks ties, so that many deals with the same date and key can span partitions.
    """
    return facts.orderBy(desc("close_date"), "uoid", "opportunity_id")


def classify_deals(crm: Crm) -> DataFrame:
    """Return the two stage flags and four labels of every deal, including open and deleted ones."""
    joined = with_nacv(with_account(crm.deals, crm.accounts, "left"), crm.schedule)
    return joined.selectExpr(build_select_list(["opportunity_id", *_LABELS], _LABELS))


def usd_amounts(crm: Crm) -> DataFrame:
    """Convert every deal's amounts to USD, returning one row per deal and matching rate."""
    joined = with_nacv(with_rate(with_total(crm.deals), crm.rates), crm.schedule)
    return joined.selectExpr(
        build_select_list(["opportunity_id", *_CONVERTED], _CONVERTED)
    )


def control_totals(
    crm: Crm,
    run_date: date,
    start: date,
    end: date,
    products: tuple[str, ...] = CONTROL_PRODUCTS,
) -> DataFrame:
    """Return distinct deal key count, won row count and USD total per geo, largest total first.

    The total covers the given products plus services and support, includes pending deals, and is
    rounded to whole dollars only at the end. Native amounts are summed exactly per rate and
    divided once.
    """
    deals_with_rates = with_rate(booked_deals(crm, run_date, start, end), crm.rates)
    deal_amounts = deals_with_rates.selectExpr(
        "geo",
        "uoid",
        "divisor",
        f"{IS_WON} AS won",
        f"{row_total(get_amount_columns(products))} AS native",
    )
    subtotals = deal_amounts.groupingSets(
        [["geo", "uoid"], ["geo", "divisor"]], "geo", "uoid", "divisor"
    ).agg(
        *aliased_columns(
            won_rows="count_if(won)", native="CAST(sum(native) AS DECIMAL(22,2))"
        )
    )
    # The inner round removes division error, so that an exact .5 rounds correctly.
    total_usd_expr = "round(round(sum(native / divisor), 8), 0)"
    totals = subtotals.groupBy("geo").agg(
        *aliased_columns(
            deal_count="count(uoid)",
            closed_won_deals="sum(won_rows) FILTER (WHERE divisor IS NOT NULL)",
            total_acv_usd=f"CAST({total_usd_expr} AS DECIMAL(28,0))",
        )
    )
    return totals.orderBy(desc("total_acv_usd"), "geo")


def _filter_booked(
    deals: DataFrame, run_date: date, start: date | None, end: date | None
) -> DataFrame:
    max_close_date = min(end or date.max, horizon(run_date))
    conditions = ["is_deleted = false", f"close_date <= {literal(max_close_date)}"]
    if start:
        conditions.append(f"close_date >= {literal(start)}")
    return deals.filter(" AND ".join([*conditions, IS_BOOKED]))


def _prefilter_for_join(df: DataFrame, deals: DataFrame, join_key: str) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the deals' join keys, unless it can be broadcast."""
    return df if fits_broadcast(df) else bloom_semi_join(df, deals, join_key)
