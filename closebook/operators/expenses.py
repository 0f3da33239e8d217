"""Aggregate operating expense by month and roll it up the department hierarchy."""

from pyspark.sql import DataFrame

from closebook.catalog import SALES_AND_MARKETING
from closebook.functions.dates import period_of
from closebook.functions.money import cents_sum
from closebook.functions.sql import literal, aliased_columns
from closebook.operators.hierarchy import ancestors
from closebook.operators.mappings import mapping_edges
from closebook.operators.skew import lookup_join


def department_tree(mappings: DataFrame) -> DataFrame:
    """Return the distinct ``department, ancestor`` pairs in the mappings, excluding self-pairs."""
    pairs = ancestors(mapping_edges(mappings, "department")).filter("child <> ancestor")
    return pairs.withColumnRenamed("child", "department")


def in_sales_and_marketing(df: DataFrame, tree: DataFrame, spread_by: str) -> DataFrame:
    """Filter to rows whose ``department`` is sales and marketing or one of its descendants."""
    root_sql = literal(SALES_AND_MARKETING)
    descendants = tree.filter(f"ancestor = {root_sql}").select("department")
    departments = descendants.union(df.sparkSession.sql(f"SELECT {root_sql}"))
    return lookup_join(df, departments, ["department"], "left_semi", spread_by)


def postings(ledger: DataFrame, *columns: str) -> DataFrame:
    """Project ledger lines to their id, posting ``period``, amount and the given columns.

    Rows with the same line id are exact duplicates, so ``distinct()`` on the result keeps one row
    per line. Projecting first keeps long memos out of the deduplication shuffle.
    """
    period_sql = f"{period_of('posting_date')} AS period"
    return ledger.selectExpr("line_id", period_sql, "amount_usd", *columns)


def sales_and_marketing_expense(ledger: DataFrame, tree: DataFrame) -> DataFrame:
    """Aggregate sales and marketing expense by posting month and ledger account."""
    posted = postings(
        ledger.filter("posting_date IS NOT NULL"), "department", "gl_account"
    )
    sm_postings = in_sales_and_marketing(posted.distinct(), tree, spread_by="line_id")
    return sm_postings.groupBy("period", "gl_account").agg(
        *aliased_columns(n_lines="count(*)", expense_usd=cents_sum("amount_usd"))
    )


def department_rollup(ledger: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute each department's monthly expense, both direct and including its descendants.

    Lines are pre-aggregated by department, and only those sums are rolled up. A department with
    two parents counts fully under both, and once under a common ancestor.
    """
    posted = postings(
        ledger.dropna(subset=["posting_date", "department"]), "department"
    ).distinct()
    direct_expense = posted.groupBy("period", "department").agg(
        *aliased_columns(n_lines="count(*)", expense_usd=cents_sum("amount_usd"))
    )
    self_pairs = tree.selectExpr("department", "department AS ancestor").distinct()
    contributions = direct_expense.join(
        tree.unionByName(self_pairs), "department", "left"
    ).selectExpr("*", "coalesce(ancestor, department) AS level")
    totals = contributions.groupBy("period", "level").agg(
        *aliased_columns(
            own_usd=cents_sum("expense_usd", where="level = department"),
            total_usd=cents_sum("expense_usd"),
            n_lines="sum(n_lines)",
        )
    )
    return totals.withColumnRenamed("level", "department")
