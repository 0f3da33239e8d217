"""Data quality gate: a metric is publishable only if it was checked and passed every check."""

from pyspark.sql import DataFrame

from closebook.functions.sql import literal, literals, aliased_columns
from closebook.operators.frames import union_by_name

METRICS = ("acv_history", "acv_live", "arr", "retention", "headcount")


def to_log_entries(check_name: str, metric: str, results: DataFrame) -> DataFrame:
    """Convert check results to the validation log schema, serializing detail columns as JSON."""
    detail_columns = ", ".join(name for name in results.columns if name != "passed")
    return results.selectExpr(
        f"{literal(metric)} AS metric",
        f"{literal(check_name)} AS check_name",
        "passed",
        f"to_json(struct({detail_columns})) AS detail",
    )


def summarize_validation(entries: DataFrame) -> DataFrame:
    """Return check and failure counts and ``publishable`` per metric, including unchecked ones."""
    all_metrics = entries.sparkSession.sql(
        f"SELECT explode(array({literals(METRICS)})) AS metric"
    )
    counts = (
        union_by_name(entries, all_metrics)
        .groupBy("metric")
        .agg(
            *aliased_columns(
                n_checks="count(check_name)",
                n_failed="count(check_name) - count_if(passed)",
            )
        )
    )
    return counts.selectExpr("*", "n_checks > 0 AND n_failed = 0 AS publishable")
