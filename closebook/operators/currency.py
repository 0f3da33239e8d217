"""Measure the impact of exchange rates on reported bookings."""

from datetime import date

from pyspark.sql import DataFrame

from closebook.catalog import REPORTING_CURRENCY
from closebook.functions.dates import month_range
from closebook.functions.money import CENTS_TOTAL, RATE, USD_TOTAL, to_usd
from closebook.functions.sql import literal, aliased_columns
from closebook.functions.stages import IS_WON
from closebook.operators.live import Crm, booked_deals
from closebook.operators.skew import lookup_join
from closebook.periods import horizon

_IS_REPORTING_CURRENCY = f"currency = {literal(REPORTING_CURRENCY)}"


def usable_rates(rates: DataFrame) -> DataFrame:
    """Return the last loaded positive rate per currency and start date; the highest breaks ties."""
    valid_rates = rates.filter(
        "rate > 0 AND currency IS NOT NULL AND start_date IS NOT NULL"
    )
    return valid_rates.groupBy("currency", "start_date").agg(
        *aliased_columns(rate="max(struct(loaded_at, rate)).rate")
    )


def as_of_revaluation(crm: Crm, run_date: date) -> DataFrame:
    """Value booked foreign-currency deals as reported and at the usable rate as of the close date.

    The as-of lookup is an equi-join: each rate is exploded to the months in which it is effective,
    so a deal only searches the few rates of its own month. Duplicate monthly rates are also
    collected into an array, which keeps one row per deal without grouping the deals.
    """
    monthly_rates = crm.rates.groupBy("currency", "start_date").agg(
        *aliased_columns(divisors="collect_list(IF(rate <> 0, rate, 1))")
    )
    deals = booked_deals(crm, run_date).filter(f"NOT {_IS_REPORTING_CURRENCY}")
    for rates in (
        monthly_rates.withColumnRenamed("start_date", "period"),
        _effective_rates(crm.rates, horizon(run_date)),
    ):
        deals = lookup_join(
            deals, rates, ["currency", "period"], "left", "opportunity_id"
        )

    reported_usd_sql = f"""aggregate(
        coalesce(divisors, array(CAST(1 AS {RATE}))),
        CAST(0 AS {USD_TOTAL}),
        (total, divisor) -> CAST(total + {to_usd("native_total", "divisor")} AS {USD_TOTAL})
    )"""
    as_of_sql = "array_max(filter(in_force, rate -> rate.start_date <= close_date))"
    revalued = deals.selectExpr("*", f"{as_of_sql} AS as_of").selectExpr(
        "opportunity_id",
        "currency",
        "close_date",
        f"{reported_usd_sql} AS reported_usd",
        "as_of.start_date AS rate_date",
        "as_of.rate AS as_of_rate",
        f"CAST(round(native_total / as_of.rate, 2) AS {USD_TOTAL}) AS revalued_usd",
    )
    return revalued.selectExpr(
        "*", f"CAST(reported_usd - revalued_usd AS {USD_TOTAL}) AS diff"
    )


def constant_currency(crm: Crm, run_date: date) -> DataFrame:
    """Convert won bookings per month and currency at that month's rate and the prior-year rate."""
    won_deals = booked_deals(crm, run_date).filter(IS_WON)
    # Limit to 20 integer digits so that the divisions below retain a decimal scale of 10.
    totals = won_deals.groupBy("period", "currency").agg(
        *aliased_columns(native_total="CAST(sum(native_total) AS DECIMAL(22,2))")
    )
    rates = usable_rates(crm.rates).filter("day(start_date) = 1")
    current_rates = rates.selectExpr("currency", "start_date AS period", "rate")
    prior_rates = rates.selectExpr(
        "currency", "add_months(start_date, 12) AS period", "rate AS prior_rate"
    )
    keys = ["period", "currency"]
    with_rates = (
        totals.join(current_rates, keys, "left")
        .join(prior_rates, keys, "left")
        .selectExpr(
            *keys,
            "native_total",
            f"IF({_IS_REPORTING_CURRENCY}, 1, rate) AS rate",
            f"IF({_IS_REPORTING_CURRENCY}, 1, prior_rate) AS prior_rate",
        )
    )
    converted = with_rates.selectExpr(
        *keys,
        f"CAST(native_total AS {CENTS_TOTAL}) AS native_total",
        "rate",
        "prior_rate",
        f"CAST(native_total / rate AS {CENTS_TOTAL}) AS actual_usd",
        f"CAST(native_total / prior_rate AS {CENTS_TOTAL}) AS constant_usd",
    )
    return converted.selectExpr(
        "*", f"CAST(actual_usd - constant_usd AS {CENTS_TOTAL}) AS fx_effect"
    )


def _effective_rates(rates: DataFrame, until: date) -> DataFrame:
    """Collect the usable rates effective on any day of each month, per currency (at most 32)."""
    next_start_sql = "lead(start_date) OVER (PARTITION BY currency ORDER BY start_date)"
    intervals = usable_rates(rates).selectExpr(
        "*", f"least({next_start_sql}, {literal(until)}) AS until"
    )
    exploded = intervals.selectExpr(
        "*", f"explode({month_range('start_date', 'until')}) AS period"
    )
    return exploded.groupBy("currency", "period").agg(
        *aliased_columns(in_force="collect_list(struct(start_date, rate))")
    )
