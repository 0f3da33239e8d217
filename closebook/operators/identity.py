"""Entity resolution for customers that appear under multiple keys or name spellings."""

from pyspark.sql import DataFrame, GroupedData

from closebook.functions.sql import aliased_columns
from closebook.functions.text import normalize_name
from closebook.operators.frames import union_by_name
from closebook.operators.hierarchy import connected_components
from closebook.operators.similarity import similar_pairs
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import materialize


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared customer key or normalized name.

    Accounts that share a value are linked to the smallest account id among them rather than
    pairwise, so a group of n accounts needs only n edges.
    """
    identifiers_sql = f"array(ucid, {normalize_name('account_name')})"
    identifiers = accounts.selectExpr(
        "account_id", f"posexplode({identifiers_sql}) AS (kind, value)"
    )
    identifiers = identifiers.filter("value <> ''")
    groups = identifiers.groupBy("kind", "value").agg(
        *aliased_columns(hub="min(account_id)", n="count(*)")
    )
    edges = lookup_join(
        identifiers, groups.filter("n > 1"), ["kind", "value"], "inner", "account_id"
    )
    components = connected_components(edges.selectExpr("account_id AS a", "hub AS b"))

    with_sizes = lookup_join(
        components,
        components.groupBy("root").count(),
        ["root"],
        "inner",
        spread_by="id",
    )
    all_accounts = accounts.selectExpr("account_id AS id").join(
        with_sizes, "id", "left"
    )
    return all_accounts.selectExpr(
        "id AS account_id",
        "coalesce(root, id) AS cluster_id",
        "coalesce(count, 1) AS cluster_size",
    )


def match_accounts(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match names on facts without a customer key to the closest account within edit distance 2.

    Ties are broken by the smallest account id. Both sides are deduplicated by normalized name
    first, and only names without an exact match go through the similarity join.
    """
    accounts_by_name = _group_by_name_key(accounts.filter("ucid IS NOT NULL"))
    account_lookup = materialize(
        accounts_by_name.agg(*aliased_columns(account="min(struct(account_id, ucid))"))
    )
    unkeyed_names = _group_by_name_key(facts.filter("ucid IS NULL OR ucid = ''")).agg(
        *aliased_columns(n_rows="count(*)")
    )
    lookup_results = materialize(unkeyed_names.join(account_lookup, "name_key", "left"))

    unmatched = lookup_results.filter("account IS NULL").drop("account")
    candidates = union_by_name(
        lookup_results.selectExpr("*", "IF(account IS NULL, NULL, 0) AS n_edits"),
        similar_pairs(unmatched, account_lookup, "name_key"),
    )
    best_matches = candidates.groupBy("name_key", "n_rows").agg(
        *aliased_columns(
            best="min(IF(account IS NULL, NULL, struct(n_edits, account)))"
        )
    )
    return best_matches.selectExpr(
        "name_key", "n_rows", "best.account.*", "best.n_edits"
    )


def _group_by_name_key(df: DataFrame) -> GroupedData:
    keyed = df.selectExpr("*", f"{normalize_name('account_name')} AS name_key")
    return keyed.filter("name_key IS NOT NULL").groupBy("name_key")
