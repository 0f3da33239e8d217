"""Customer-level bookings analysis: concentration, product ownership and parent company rollups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from closebook.catalog import PRODUCTS
from closebook.functions.money import usd_sum
from closebook.functions.sql import literal, literals, aliased_columns, safe_divide
from closebook.operators.hierarchy import find_roots
from closebook.operators.live import Crm, booked_totals
from closebook.operators.ordering import with_running_aggregates
from closebook.operators.reports import filter_won
from closebook.periods import month_start

PRODUCT_NAMES = f"array({literals(PRODUCTS)})"


def purchases(facts: DataFrame) -> DataFrame:
    """Return the won facts that have a non-empty customer key."""
    return filter_won(facts).filter("ucid <> ''")


def concentration(facts: DataFrame, last_month: date, months: int = 12) -> DataFrame:
    """Rank customers by total bookings, if positive, in the ``months`` ending at ``last_month``."""
    start = literal(month_start(last_month, 1 - months))
    end = literal(month_start(last_month))
    recent = purchases(facts).filter(f"period BETWEEN {start} AND {end}")
    customers = recent.groupBy("ucid").agg(
        *aliased_columns(acv_usd=usd_sum("total_acv_usd"), as_of=end)
    )
    ranked = with_running_aggregates(
        customers.filter("acv_usd > 0"),
        ["as_of"],
        [desc("acv_usd"), "ucid"],
        customers=("sum", "1"),
        acv=("sum", "acv_usd"),
    )
    return ranked.selectExpr(
        "ucid",
        "acv_usd",
        "customers_before + 1 AS rank_no",
        f"{safe_divide('acv_usd', 'acv_overall')} AS acv_share",
        f"{safe_divide('acv_before + acv_usd', 'acv_overall')} AS cumulative_share",
    )


def baskets(facts: DataFrame, **conditions: str) -> DataFrame:
    """Return one row per customer, with a basket column for each named condition on its facts.

    A basket is a bitmask, in catalog order, of the products purchased for a positive amount.
    """
    bitmask_sql = " + ".join(
        f"IF({product}_sl + {product}_cpi > 0, {1 << bit}L, 0)"
        for bit, product in enumerate(PRODUCTS)
    )
    with_bitmask = purchases(facts).selectExpr("*", f"{bitmask_sql} AS bought")
    return with_bitmask.groupBy("ucid").agg(
        *aliased_columns(
            **{
                name: f"bit_or(IF({condition}, bought, 0))"
                for name, condition in conditions.items()
            }
        )
    )


def attach_rates(facts: DataFrame) -> DataFrame:
    """For each ordered product pair, compute how many owners of the first also own the second.

    Customers are pre-aggregated to counts per distinct basket, whose cardinality is bounded by the
    catalog. Each pair is then a sum over those counts.
    """
    customer_baskets = baskets(facts, basket="true").filter("basket <> 0")
    basket_counts = customer_baskets.groupBy("basket").count()
    bits = range(len(PRODUCTS))
    owner_counts_sql = ", ".join(f"sum(count * getbit(basket, {bit}))" for bit in bits)
    totals = basket_counts.agg(
        *aliased_columns(
            all=f"struct(sum(count) AS n, array({owner_counts_sql}) AS owners)"
        )
    )

    exploded = basket_counts.selectExpr(
        "*", f"posexplode({PRODUCT_NAMES}) AS (bit, product)"
    )
    products = (
        exploded.filter("getbit(basket, bit) = 1")
        .groupBy("product")
        .agg(
            *aliased_columns(
                n_owners="sum(count)", also_own=f"array({owner_counts_sql})"
            )
        )
    )
    pairs = products.withColumn("everyone", totals.scalar()).selectExpr(
        "*", "posexplode(also_own) AS (other, n_both)"
    )
    return pairs.selectExpr(
        "product",
        f"{PRODUCT_NAMES}[other] AS other_product",
        "n_owners",
        "n_both",
        "n_both / n_owners AS attach_rate",
        "try_divide(n_both / n_owners, everyone.owners[other] / everyone.n) AS lift",
    ).filter("n_both > 0 AND product <> other_product")


def family_bookings(crm: Crm, run_date: date) -> DataFrame:
    """Roll up account counts and won CRM bookings to each ultimate parent company."""
    roots = find_roots(
        crm.accounts.selectExpr("account_id AS id", "parent_account_id AS parent")
    )
    bookings = (
        filter_won(booked_totals(crm, run_date))
        .groupBy(*aliased_columns(id="account_id"))
        .agg(*aliased_columns(n_rows="count(*)", acv="sum(total_acv_usd)"))
    )
    root_totals = (
        roots.join(bookings, "id", "left")
        .groupBy(*aliased_columns(root_account_id="root"))
        .agg(
            *aliased_columns(
                n_accounts="count(*)",
                won_rows="coalesce(sum(n_rows), 0)",
                won_acv_usd=usd_sum("acv"),
            )
        )
    )
    names = crm.accounts.selectExpr(
        "account_id AS root_account_id", "account_name AS root_name"
    )
    return names.join(root_totals, "root_account_id")
