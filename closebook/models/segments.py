"""Customer segmentation by product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from closebook.catalog import PRODUCTS
from closebook.functions.sql import aliased_columns
from closebook.models.fitting import fit
from closebook.operators.customers import purchases
from closebook.sources.scratch import materialize

MAX_ITERATIONS = 20
CONVERGENCE_TOLERANCE = 1e-3


def product_mix(facts: DataFrame) -> DataFrame:
    """Compute ``mix``, each product's share of a customer's bookings. Net refunds count as 0."""
    sums = (
        f"double(greatest(sum({product}_sl + {product}_cpi), 0))"
        for product in PRODUCTS
    )
    spend = (
        purchases(facts)
        .groupBy("ucid")
        .agg(*aliased_columns(spend=f"array({', '.join(sums)})"))
    )
    totals = spend.selectExpr(
        "*", "aggregate(spend, 0D, (sum, usd) -> sum + usd) AS total"
    )
    return totals.filter("array_max(spend) > 0").selectExpr(
        "ucid", "transform(spend, usd -> usd / total) AS mix"
    )


def mix_segments(facts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each customer's product mix and its k-means cluster as ``segment_no``."""
    mixes = materialize(product_mix(facts))
    if mixes.isEmpty():
        return mixes.selectExpr("*", "0 AS segment_no")
    dataset = mixes.withColumn("features", array_to_vector(mixes["mix"]))
    estimator = KMeans(
        predictionCol="segment_no",
        k=num_segments,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        seed=0,
        # The block solver fails when there are fewer distinct mixes than segments.
        solver="row",
    )
    return fit(estimator, dataset).transform(dataset).drop("features")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean product mix of each segment."""
    means = ", ".join(f"avg(mix[{index}])" for index in range(len(PRODUCTS)))
    return segmented.groupBy("segment_no").agg(
        *aliased_columns(n_customers="count(*)", mean_mix=f"array({means})")
    )
