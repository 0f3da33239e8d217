"""Bookings reports. ``facts`` may be live, flash or both, and must have a ``period`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.catalog import PRODUCTS, SERVICES
from closebook.functions.dates import month_range, period_of
from closebook.functions.money import USD_TOTAL, usd_sum
from closebook.functions.sql import literals, aliased_columns, safe_divide
from closebook.operators.series import fill_months
from closebook.sources.scratch import materialize

FILTER_DIMENSIONS = ("geo", "enterprise_flag", "segment", "fulfillment_channel")
PRODUCT_MEASURES = ("sales_led", "cpi", "total")


def with_period(facts: DataFrame) -> DataFrame:
    """Add the month of ``eom`` as ``period``."""
    return facts.selectExpr("*", f"{period_of('eom')} AS period")


def filter_won(facts: DataFrame, include_pending: bool = False) -> DataFrame:
    """Return closed-won facts, or all facts if ``include_pending`` is set."""
    return facts if include_pending else facts.filter("is_closed_won")


def bookings_by(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum bookings and NACV and count non-null deal keys, grouped by ``keys``."""
    return facts.groupBy(*keys).agg(
        *aliased_columns(
            total_acv_usd=usd_sum("total_acv_usd"),
            nacv_usd=usd_sum("nacv_usd"),
            deal_count="count(uoid)",
        )
    )


def acv_by_geo(
    facts: DataFrame, include_pending: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate and sort bookings by month and geo, excluding facts with a null geo.

    Here and in the reports below, ``within`` lists leading grouping keys, such as the workbook.
    """
    keys = [*within, "period", "geo"]
    facts_with_geo = filter_won(facts, include_pending).filter("geo IS NOT NULL")
    return bookings_by(facts_with_geo, keys).orderBy(*keys)


def acv_by_new_existing(
    facts: DataFrame, include_pending: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate bookings by month, geo and new or existing customer, excluding null labels."""
    keys = [*within, "period", "geo", "new_vs_existing"]
    labelled = filter_won(facts, include_pending).filter(
        "geo IS NOT NULL AND new_vs_existing IS NOT NULL"
    )
    totals = labelled.groupBy(*keys).agg(
        *aliased_columns(total_acv_usd=usd_sum("total_acv_usd"))
    )
    return totals.orderBy(*keys)


def acv_by_product(
    facts: DataFrame, include_pending: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales-led and price-uplift bookings by month and product, including zeros.

    Facts are aggregated in wide format, so only the monthly totals are unpivoted.
    """
    keys = [*within, "period"]
    product_structs = (
        f"named_struct('product', '{product}', 'sales_led', {usd_sum(f'{product}_sl')},"
        f" 'cpi', {usd_sum(f'{product}_cpi')})"
        for product in PRODUCTS
    )
    wide_totals = (
        filter_won(facts, include_pending)
        .groupBy(*keys)
        .agg(*aliased_columns(products=f"array({', '.join(product_structs)})"))
    )
    unpivoted = wide_totals.selectExpr(*keys, "inline(products)")
    return unpivoted.selectExpr(
        "*", f"CAST(sales_led + cpi AS {USD_TOTAL}) AS total"
    ).orderBy(*keys, "product")


def product_ranking(by_product: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank products from ``acv_by_product`` by descending total over all months, omitting zeros."""
    totals = by_product.groupBy(*within, "product").agg(
        *aliased_columns(**{measure: usd_sum(measure) for measure in PRODUCT_MEASURES})
    )
    # The collected list is bounded: at most one entry per catalog product.
    entry_struct = "struct(-total AS place, product, sales_led, cpi, total)"
    rankings = (
        totals.filter("total <> 0")
        .groupBy(*within)
        .agg(*aliased_columns(ranking=f"sort_array(collect_list({entry_struct}))"))
    )
    ordered = rankings.orderBy(*within) if within else rankings
    return ordered.selectExpr(
        *within, "posexplode(ranking) AS (position, entry)"
    ).selectExpr(
        *within,
        "entry.product",
        *(f"entry.{measure}" for measure in PRODUCT_MEASURES),
        "position + 1 AS rank_no",
    )


def acv_with_pending(facts: DataFrame) -> DataFrame:
    """Aggregate won and pending bookings into separate columns by month, geo and data source."""
    return (
        facts.filter("geo IS NOT NULL")
        .groupBy("period", "geo", "data_source")
        .agg(
            *aliased_columns(
                won_acv_usd=usd_sum("total_acv_usd", where="is_closed_won"),
                pending_acv_usd=usd_sum("total_acv_usd", where="is_closed_pending"),
                total_acv_usd=usd_sum("total_acv_usd"),
                nacv_usd=usd_sum("nacv_usd"),
                deal_count="count(uoid)",
            )
        )
    )


def acv_subtotals(facts: DataFrame) -> DataFrame:
    """Build a monthly cube of won rows, customers and bookings over the dashboard's filters.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first dimension as the highest
    bit. It distinguishes subtotals from real nulls. Facts are pre-aggregated to one row per
    customer and cube cell, then repartitioned by month and customer, so that each row's sixteen
    copies are generated and partially aggregated within a task rather than shuffled.
    """
    customer_key = aliased_columns(ucid="IF(ucid <> '', ucid, NULL)")
    customer_totals = (
        filter_won(facts)
        .groupBy("period", *FILTER_DIMENSIONS, *customer_key)
        .agg(*aliased_columns(n_rows="count(*)", acv="sum(total_acv_usd)"))
    )
    bit_positions = dict(
        zip(FILTER_DIMENSIONS, reversed(range(len(FILTER_DIMENSIONS))))
    )
    grouping_id_expr = (
        f"explode(sequence(0, {2 ** len(bit_positions) - 1})) AS rolled_up"
    )
    dimension_exprs = {
        name: f"IF(getbit(rolled_up, {bit}) = 0, {name}, NULL)"
        for name, bit in bit_positions.items()
    }
    cube = customer_totals.repartition("period", "ucid").selectExpr(
        "*", grouping_id_expr
    )
    return cube.groupBy("period", "rolled_up", *aliased_columns(**dimension_exprs)).agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            n_customers="count(DISTINCT ucid)",
            total_acv_usd=usd_sum("acv"),
        )
    )


def period_trends(by_geo: DataFrame) -> DataFrame:
    """Compute QTD, YTD, trailing twelve-month and year-on-year bookings from ``acv_by_geo``."""
    totals = materialize(
        by_geo.groupBy("geo", "period").agg(
            *aliased_columns(acv_usd=usd_sum("total_acv_usd"))
        )
    )
    bounds = totals.agg(*aliased_columns(first="min(period)", last="max(period)"))
    month_spine = bounds.selectExpr(
        f"explode({month_range('first', 'last')}) AS period"
    )

    def build_running_sum(partition_suffix: str, lookback: str) -> str:
        window = f"PARTITION BY geo{partition_suffix} ORDER BY period ROWS {lookback} PRECEDING"
        return f"CAST(sum(acv_usd) OVER ({window}) AS {USD_TOTAL})"

    trends = fill_months(totals, ["geo"], ["acv_usd"], month_spine).selectExpr(
        "*",
        f"{build_running_sum(', year(period), quarter(period)', 'UNBOUNDED')} AS qtd_usd",
        f"{build_running_sum(', year(period)', 'UNBOUNDED')} AS ytd_usd",
        f"{build_running_sum('', '11')} AS ttm_usd",
        "lag(acv_usd, 12) OVER (PARTITION BY geo ORDER BY period) AS prior_year_usd",
    )
    return trends.selectExpr(
        "*", f"{safe_divide('acv_usd', 'prior_year_usd')} - 1 AS yoy_growth"
    )


def top_deals(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` won rows by ACV for each month and geo.

    Spark applies the limit within every input partition first, so only ``limit`` rows per group
    and partition are shuffled, regardless of the month's size.
    """
    order_by = (
        "total_acv_usd DESC, uoid NULLS LAST, ucid NULLS LAST, account_name NULLS LAST"
    )
    ranked = filter_won(facts).selectExpr(
        "period",
        "geo",
        f"row_number() OVER (PARTITION BY period, geo ORDER BY {order_by}) AS rank_no",
        "uoid",
        "ucid",
        "account_name",
        "total_acv_usd",
    )
    return ranked.filter(f"rank_no <= {limit}")


def product_lines(facts: DataFrame) -> DataFrame:
    """Unpivot facts into one row per non-zero amount, for drill-down."""
    line_specs = [
        *((product, "sales_led", f"{product}_sl") for product in PRODUCTS),
        *((product, "cpi", f"{product}_cpi") for product in PRODUCTS),
        *((service, "single", column) for service, column in SERVICES.items()),
    ]
    products, measures, amount_columns = zip(*line_specs)
    id_columns = ("period", "data_source", "ucid", "uoid", "geo", "is_closed_won")
    unpivoted = facts.selectExpr(
        *id_columns,
        f"posexplode(array({', '.join(amount_columns)})) AS (position, amount_usd)",
    )
    return unpivoted.filter("amount_usd <> 0").selectExpr(
        *id_columns,
        f"array({literals(products)})[position] AS product",
        f"array({literals(measures)})[position] AS measure",
        "amount_usd",
    )
