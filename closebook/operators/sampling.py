"""Audit sampling and approximate aggregates over the facts, with documented guarantees."""

from pyspark.sql import DataFrame

from closebook.functions.dates import month_index
from closebook.functions.money import USD, USD_TOTAL
from closebook.functions.sql import aliased_columns
from closebook.operators.flash import ROW_KEY
from closebook.operators.ordering import with_running_aggregates
from closebook.operators.reports import filter_won

QUANTILES = {"p25_usd": 0.25, "p50_usd": 0.5, "p75_usd": 0.75, "p95_usd": 0.95}

# The KLL sketch is exact up to this many values. Above that, rank error is below about 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# The theta sketch keeps the 2^14 smallest hashes: exact up to that many, then 0.8% standard error.
SKETCH_BITS = 14


def monetary_unit_sample(approved_facts: DataFrame, num_points: int = 25) -> DataFrame:
    """Draw a systematic monetary unit sample of each month's approved won rows.

    Amounts are accumulated in sheet order, and the monthly total is divided into ``num_points``
    equal intervals, each sampled at its midpoint. Selection is deterministic and weighted by
    amount. ``hits`` is the number of sampling points that fall within a row.
    """
    population = (
        filter_won(approved_facts)
        .filter("total_acv_usd > 0")
        .selectExpr(*ROW_KEY, "period", "uoid", "total_acv_usd")
    )
    running_totals = with_running_aggregates(
        population, ["period"], ["source_file", "row_no"], usd=("sum", "total_acv_usd")
    )

    def count_points_up_to(amount: str) -> str:
        cumulative = f"CAST({amount} AS {USD_TOTAL})"
        total = f"CAST(usd_overall AS {USD_TOTAL})"
        return f"({2 * num_points} * {cumulative} + {total}) DIV (2 * {total})"

    hits = f"int({count_points_up_to('usd_before + total_acv_usd')} - {count_points_up_to('usd_before')})"
    return running_totals.selectExpr(*population.columns, f"{hits} AS hits").filter(
        "hits > 0"
    )


def deal_size_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate quantiles of won deal sizes by quarter and geo.

    Each estimate is a value observed in its group. The mergeable sketches store amounts as
    integer millionths because a double cannot represent every amount exactly.
    """
    ranks = ", ".join(f"{rank}D" for rank in QUANTILES.values())
    sketch = f"kll_sketch_agg_bigint(bigint(total_acv_usd * 1000000), {QUANTILE_SKETCH_SIZE})"
    quantiles = (
        filter_won(facts)
        .groupBy(*aliased_columns(quarter_start="trunc(period, 'QUARTER')"), "geo")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                sizes=f"kll_sketch_get_quantile_bigint({sketch}, array({ranks}))",
            )
        )
    )
    quantile_exprs = (
        f"CAST(sizes[{i}] * 0.000001 AS {USD}) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    return quantiles.selectExpr("quarter_start", "geo", "n_rows", *quantile_exprs)


def customer_sketches(facts: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of distinct buying customers per month and geo.

    Sketches can be merged with ``theta_union_agg`` to count any range of months or geos without
    rescanning the facts. Estimates are unaffected by row order or duplicates.
    """
    return (
        filter_won(facts)
        .filter("ucid <> ''")
        .groupBy("period", "geo")
        .agg(
            *aliased_columns(
                n_rows="count(*)", sketch=f"theta_sketch_agg(ucid, {SKETCH_BITS})"
            )
        )
    )


def buying_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct customers per geo."""
    ttm_window = f"PARTITION BY geo ORDER BY {month_index('period')} RANGE 11 PRECEDING"
    ttm_sketch = f"theta_union_agg(sketch, {SKETCH_BITS}) OVER ({ttm_window})"
    return sketches.selectExpr(
        "period",
        "geo",
        "n_rows",
        "theta_sketch_estimate(sketch) AS customers",
        f"theta_sketch_estimate({ttm_sketch}) AS ttm_customers",
    )
