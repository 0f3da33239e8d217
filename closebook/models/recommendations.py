"""Recommendations for the products that a customer is most likely to buy next.

Ownership of each product is regressed on ownership of the others. The co-ownership counts give a
closed-form solution for all products at once (Steck, "Embarrassingly Shallow Autoencoders for
Sparse Data", 2019). Spark aggregates over all customers, leaving a catalog-sized matrix to invert.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from closebook.catalog import PRODUCTS
from closebook.functions.sql import literal, aliased_columns
from closebook.operators.customers import baskets
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import materialize

SUGGESTIONS = 3

# Shrinks the weights toward 0, so the ranking tends toward popularity when there are few customers.
RIDGE_PENALTY = 20.0


def recommend(facts: DataFrame, learn_before: date) -> tuple[DataFrame, DataFrame]:
    """Return recommendations trained on periods before ``learn_before``, and holdout metrics.

    The single metrics row gives the hit rate: among customers who later added a product, the share
    who added a recommended one. It also gives the hit rate of a most-owned-products baseline.
    """
    cutoff = literal(learn_before)
    history = baskets(facts, owned=f"period < {cutoff}", later=f"period >= {cutoff}")
    customers = materialize(history.filter("owned <> 0"))
    cooccurrence = _co_ownership(customers)
    # Customers with the same basket get the same recommendations, so score each basket only once.
    basket_recs = (
        customers.select("owned")
        .distinct()
        .selectExpr(
            "owned",
            f"{_top_unowned_products(_fit_ridge_weights(cooccurrence))} AS learned",
            f"{_top_unowned_products(_popularity_weights(cooccurrence))} AS popular",
        )
    )
    customer_recs = lookup_join(
        customers, materialize(basket_recs), ["owned"], "inner", spread_by="ucid"
    )

    exploded = customer_recs.selectExpr(
        "ucid", "posexplode(learned) AS (position, pick)"
    )
    recommendations = exploded.selectExpr(
        "ucid", "position + 1 AS rank_no", "pick.product", "-pick.place AS score"
    )
    hit_rates = customer_recs.filter("later & ~owned <> 0").agg(
        *aliased_columns(
            n_customers="count(*)",
            hit_rate=_hit_rate("learned"),
            most_owned_hit_rate=_hit_rate("popular"),
        )
    )
    return recommendations, hit_rates


def _co_ownership(customers: DataFrame) -> np.ndarray:
    """Count the owners of each product pair. The last index is an intercept owned by everyone."""
    size = len(PRODUCTS) + 1
    basket_counts = customers.groupBy(
        *aliased_columns(basket=f"owned | {1 << len(PRODUCTS)}L")
    ).count()
    exploded = basket_counts.selectExpr("*", f"explode(sequence(0, {size - 1})) AS bit")
    sums = ", ".join(
        f"sum(count * getbit(basket, {other_bit}))" for other_bit in range(size)
    )
    rows = (
        exploded.filter("getbit(basket, bit) = 1")
        .groupBy("bit")
        .agg(*aliased_columns(n=f"array({sums})"))
    )
    cooccurrence = np.zeros((size, size))
    for bit, counts in rows.collect():
        cooccurrence[bit] = counts
    return cooccurrence


def _fit_ridge_weights(cooccurrence: np.ndarray) -> np.ndarray:
    """Fit ridge weights, where ``[i, j]`` is the effect of owning product i on j's score."""
    penalties = np.diag([RIDGE_PENALTY] * len(PRODUCTS) + [1e-6])
    precision = np.linalg.inv(cooccurrence + penalties)
    return np.eye(len(precision)) - precision / np.diag(precision)


def _popularity_weights(cooccurrence: np.ndarray) -> np.ndarray:
    weights = np.zeros_like(cooccurrence)
    weights[-1] = cooccurrence[-1]
    return weights


def _top_unowned_products(weights: np.ndarray) -> str:
    """Build SQL for the top-scoring products not in the ``owned`` basket, breaking ties by name."""
    entries = []
    for bit, product in enumerate(PRODUCTS):
        *coefficients, intercept = weights[:, bit]
        terms = [
            f"{w:.9f}D * getbit(owned, {i})" for i, w in enumerate(coefficients) if w
        ]
        score = " + ".join([f"{intercept:.9f}D", *terms])
        entries.append(
            f"named_struct('place', -({score}), 'product', '{product}', 'bit', {bit})"
        )
    unowned = (
        f"filter(array({', '.join(entries)}), entry -> getbit(owned, entry.bit) = 0)"
    )
    return f"slice(sort_array({unowned}), 1, {SUGGESTIONS})"


def _hit_rate(recommendations_col: str) -> str:
    return (
        f"avg(int(exists({recommendations_col}, pick -> getbit(later, pick.bit) = 1)))"
    )
