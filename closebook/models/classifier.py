"""Logistic regression on a dataset split into training, test and scoring rows."""

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebook.functions.sql import aliased_columns
from closebook.models.fitting import fit
from closebook.sources.scratch import materialize

NUM_HASHED_FEATURES = 4096
REGULARISATION = 0.01
MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 1e-4

# Rounds away the noise that floating-point summation order introduces during fitting.
PROBABILITY_DIGITS = 6

# The area under the ROC curve is computed from at most 10,001 probability bins.
ROC_DIGITS = 4


def fit_and_score(
    dataset: DataFrame, label_col: str, feature_cols: Collection[str]
) -> DataFrame:
    """Fit on the rows whose ``split`` is 'train' and predict a ``probability`` for every row.

    String and boolean features are hashed, so unseen and null categories need no vocabulary and
    nothing leaks into the model from other splits. With no training rows, every probability is 0.5.
    """
    dataset = materialize(dataset)
    output_cols = [name for name in dataset.columns if name not in feature_cols]
    if dataset.filter("split = 'train'").isEmpty():
        return dataset.selectExpr(*output_cols, "0.5D AS probability")

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    hashed = hasher.transform(dataset)
    training = hashed.filter("split = 'train'").selectExpr(
        "features", f"double({label_col}) AS label"
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    probability = F.round(vector_to_array(col("probability"))[1], PROBABILITY_DIGITS)
    return (
        fit(estimator, training)
        .transform(hashed)
        .select(*output_cols, probability.alias("probability"))
    )


def evaluate_holdout(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of test set metrics: row count, base rate, mean probability and ROC AUC."""
    holdout = scored.filter("split = 'test'")
    bins = holdout.groupBy(
        *aliased_columns(bin=f"round(probability, {ROC_DIGITS})")
    ).agg(
        *aliased_columns(
            yes=f"count_if({label_col})",
            no=f"count_if(NOT {label_col})",
            mass="sum(probability)",
        )
    )
    # Count the negatives in lower bins for each positive; ties within a bin count as half.
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(bin, yes, no))),
        named_struct('below', 0D, 'pairs', 0D),
        (seen, b) -> named_struct(
            'below', seen.below + b.no, 'pairs', seen.pairs + b.yes * (seen.below + b.no / 2)
        )
    ).pairs"""
    return bins.agg(
        *aliased_columns(
            n_cases="coalesce(sum(yes + no), 0)",
            base_rate="sum(yes) / sum(yes + no)",
            mean_probability="sum(mass) / sum(yes + no)",
            area_under_roc=f"try_divide({concordant_pairs}, double(sum(yes)) * sum(no))",
        )
    )
