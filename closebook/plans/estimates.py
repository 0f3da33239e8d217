"""Machine learning queries. Model results are stored alongside their evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.models import (
    anomalies,
    classifier,
    forecast,
    outcomes,
    recommendations,
    segments,
)
from closebook.operators import reports
from closebook.periods import RUN_DATE, last_closed_month, year_start
from closebook.sources.store import Draft, Store

log = logging.getLogger(__name__)


def win_probability(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Predict each deal's win probability, training on deals won or lost before this year."""
    books = Books(spark, data_dir)
    deals = books.table("crm_opportunities")
    accounts = books.table("crm_accounts")
    scored = outcomes.win_probability(deals, accounts, test_from=year_start(run_date))
    with Store(spark, output).commit() as draft:
        scored = draft.replace("win_probability", scored)
        _record_model_metrics(
            draft, "win_probability_quality", classifier.evaluate_holdout(scored, "won")
        )
    return scored


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Predict each paying customer's churn probability (no ARR six months after the last close)."""
    books = Books(spark, data_dir, store=output)
    accounts = books.table("crm_accounts")
    scored = outcomes.churn_risk(
        books.monthly_arr, accounts, last_closed_month(run_date)
    )
    with Store(spark, output).commit() as draft:
        scored = draft.replace("churn_risk", scored)
        _record_model_metrics(
            draft, "churn_risk_quality", classifier.evaluate_holdout(scored, "churned")
        )
    return scored


def bookings_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Forecast this year's monthly bookings per geo from prior years, alongside the actuals."""
    acv_by_geo = reports.acv_by_geo(
        Books(spark, data_dir, run_date, output).unified_facts
    )
    with Store(spark, output).commit() as draft:
        forecasts = draft.replace(
            "bookings_forecast", forecast.bookings_forecast(acv_by_geo, run_date)
        )
        _record_model_metrics(
            draft, "bookings_forecast_error", forecast.forecast_error(forecasts)
        )
    return forecasts.drop("flat_usd")


def customer_mix_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    count: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Cluster customers into segments by purchased product mix."""
    segmented = segments.mix_segments(
        Books(spark, data_dir, run_date, output).unified_facts, count
    )
    snapshot = Store(spark, output).write_tables(
        customer_segments=segmented,
        segment_profiles=segments.segment_profiles(segmented),
    )
    return snapshot.read("customer_segments")


def next_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Recommend three additional products per customer, training on purchases before this year."""
    facts = Books(spark, data_dir, run_date, output).unified_facts
    recommended, hit_rates = recommendations.recommend(
        facts, learn_before=year_start(run_date)
    )
    with Store(spark, output).commit() as draft:
        _record_model_metrics(draft, "recommendation_hit_rates", hit_rates)
        return draft.replace("recommendations", recommended)


def flash_row_anomalies(
    spark: SparkSession, data_dir: str, count: int = 25, store: str | None = None
) -> DataFrame:
    """Rank each upload's most anomalous rows relative to typical approved rows, with a reason."""
    scored = anomalies.anomaly_scores(Books(spark, data_dir, store=store).flash_facts)
    return anomalies.top_anomalies(scored, count)


def _record_model_metrics(draft: Draft, table: str, metrics: DataFrame) -> None:
    log.info("%s: %s", table, draft.replace(table, metrics).first().asDict())
