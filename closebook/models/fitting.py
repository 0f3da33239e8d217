"""Fitting MLlib estimators."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


def fit(estimator: Estimator, training: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    The summary references the session and would be serialized with every scoring task, which fails
    in Spark 4.1 once anything in that session has used an ``Observation``.
    """
    model = estimator.fit(training)
    model._java_obj.setSummary(training.sparkSession._jvm.scala.Option.empty())
    return model
