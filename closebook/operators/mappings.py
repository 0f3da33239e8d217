"""Roll up bookings through manually maintained dimension maps, without loss or double counting."""

from pyspark.sql import DataFrame

from closebook.catalog import PRODUCTS
from closebook.functions.money import usd_sum
from closebook.functions.sql import literal, literals, aliased_columns
from closebook.operators.frames import union_by_name
from closebook.operators.reports import PRODUCT_MEASURES, filter_won


def mapping_edges(maps: DataFrame, map_name: str) -> DataFrame:
    """Return the non-null ``child, parent`` pairs of one map, including duplicates."""
    entries = maps.filter(f"map_name = {literal(map_name)}")
    return entries.selectExpr("child_name AS child", "parent_name AS parent").dropna()


def single_parents(maps: DataFrame, map_name: str) -> DataFrame:
    """Keep each child's first ``parent`` in code point order; rename ``child`` to the map name."""
    parents = (
        mapping_edges(maps, map_name)
        .groupBy("child")
        .agg(*aliased_columns(parent="min(parent)"))
    )
    return parents.withColumnRenamed("child", map_name)


def find_mapping_issues(
    maps: DataFrame, deals: DataFrame, employees: DataFrame, ledger_lines: DataFrame
) -> DataFrame:
    """Return names that are unmapped, mapped to multiple parents, or listed but unused.

    ``n_uses`` counts the deals, employees, ledger lines, catalog products and sub-departments that
    reference the name. Only a department may be listed without a parent.
    """
    entries = maps.filter("child_name IS NOT NULL")
    parent_departments = (
        mapping_edges(maps, "department").distinct().selectExpr("parent AS department")
    )
    references = union_by_name(
        maps.sparkSession.sql(
            f"SELECT 'product' AS map_name, explode(array({literals(PRODUCTS)})) AS child_name"
        ),
        deals.selectExpr("'booking_team' AS map_name", "booking_team AS child_name"),
        *(
            df.selectExpr("'department' AS map_name", "department AS child_name")
            for df in (employees, ledger_lines, parent_departments)
        ),
    )
    combined = union_by_name(
        references.dropna().selectExpr("*", "true AS is_use"), entries
    )
    name_counts = combined.groupBy("map_name", "child_name").agg(
        *aliased_columns(
            n_uses="count(is_use)",
            n_entries="count(*) - count(is_use)",
            n_parents="count(DISTINCT parent_name)",
        )
    )
    fault_expr = """CASE
        WHEN n_parents > 1 THEN 'several_parents'
        WHEN n_uses = 0 THEN 'unused'
        WHEN n_entries = 0 OR (n_parents = 0 AND map_name <> 'department') THEN 'unmapped'
    END"""
    return name_counts.selectExpr("*", f"{fault_expr} AS fault").filter(
        "fault IS NOT NULL"
    )


def acv_by_product_family(by_product: DataFrame, maps: DataFrame) -> DataFrame:
    """Aggregate the output of ``acv_by_product`` by quarter and product family."""
    mapped = by_product.join(single_parents(maps, "product"), "product", "left")
    keys = aliased_columns(
        quarter_start="trunc(period, 'QUARTER')", family="coalesce(parent, 'Unmapped')"
    )
    return mapped.groupBy(*keys).agg(
        *aliased_columns(**{measure: usd_sum(measure) for measure in PRODUCT_MEASURES})
    )


def acv_by_booking_team(
    facts: DataFrame, deals: DataFrame, maps: DataFrame
) -> DataFrame:
    """Aggregate won bookings by month and team group, looked up from each fact's CRM deal.

    Facts are pre-aggregated by deal ID and month, so a null or placeholder ID shared by many facts
    does not skew the join.
    """
    deal_totals = (
        filter_won(facts)
        .groupBy("sfdc_opp_id", "period")
        .agg(*aliased_columns(n_rows="count(*)", acv="sum(total_acv_usd)"))
    )
    team_lookup = (
        deals.filter("sfdc_opp_id <> ''")
        .groupBy("sfdc_opp_id")
        .agg(
            *aliased_columns(
                booking_team="min_by(booking_team, opportunity_id)", in_crm="true"
            )
        )
    )
    joined = deal_totals.join(team_lookup, "sfdc_opp_id", "left")
    by_team = joined.groupBy("period", "booking_team", "in_crm").agg(
        *aliased_columns(n_rows="sum(n_rows)", acv=usd_sum("acv"))
    )
    mapped = by_team.join(single_parents(maps, "booking_team"), "booking_team", "left")
    team_group_expr = "IF(in_crm, coalesce(parent, 'Unmapped'), 'Not in CRM')"
    return mapped.groupBy("period", *aliased_columns(team_group=team_group_expr)).agg(
        *aliased_columns(n_rows="sum(n_rows)", total_acv_usd=usd_sum("acv"))
    )
