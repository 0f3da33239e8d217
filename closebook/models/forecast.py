"""One-year bookings forecast per geo, using a linear trend with multiplicative seasonality.

Deals cluster at quarter end and especially at year end, so there are four seasonal factors: one
for each month of a quarter, plus one for December. A few years of history cannot support twelve
monthly factors. The model is fitted on square roots, so that a single outlier deal distorts neither
trend nor seasonality, and the prediction interval is right-skewed, as bookings are.
"""

from datetime import date

from pyspark.sql import DataFrame

from closebook.functions.dates import month_index
from closebook.functions.sql import literal, aliased_columns, safe_divide
from closebook.operators.series import calendar_months, fill_months
from closebook.periods import month_start, year_start

HISTORY_MONTHS = 30
MIN_OBSERVED_MONTHS = 24
FITTED_PARAMETERS = 5

# Student's t critical value for a two-sided 80% interval at the minimum of 19 degrees of freedom.
T_80 = 1.328

_SEASON = "IF(month(period) = 12, 3, (month(period) - 1) % 3)"
_BY_GEO = "OVER (PARTITION BY geo)"
_BY_SEASON = f"OVER (PARTITION BY geo, {_SEASON})"


def bookings_forecast(geo_acv: DataFrame, run_date: date) -> DataFrame:
    """Forecast each month of the run date's year from prior ``acv_by_geo``, with an 80% interval.

    Missing months are treated as unreported rather than as 0, and geos with too few reported
    months are excluded. ``actual_usd`` is populated for closed months. ``flat_usd``, the historical
    monthly mean, is the naive baseline to compare the forecast against.
    """
    start_date = year_start(run_date)
    months = calendar_months(
        geo_acv.sparkSession,
        month_start(start_date, -HISTORY_MONTHS),
        month_start(start_date, 11),
    )
    reported = geo_acv.groupBy("geo", "period").agg(
        *aliased_columns(acv="max(total_acv_usd)", seen="count(*)")
    )
    series = fill_months(reported, ["geo"], ["acv", "seen"], months).selectExpr(
        "*",
        f"{month_index('period')} - {month_index(literal(start_date))} AS t",
        f"IF(seen > 0 AND period < {literal(start_date)}, sign(acv) * sqrt(abs(acv)), NULL) AS y",
    )

    initial_fit = series.selectExpr(
        "*", f"count(y) {_BY_GEO} AS n", f"{_linear_trend('y')} AS rough"
    )
    factor = safe_divide(
        f"sum(y) {_BY_SEASON}", f"sum(IF(y IS NULL, NULL, rough)) {_BY_SEASON}"
    )
    seasonal = initial_fit.filter(f"n >= {MIN_OBSERVED_MONTHS}").selectExpr(
        "*", f"IF({factor} > 0, {factor}, 1) AS factor"
    )
    fitted = seasonal.selectExpr("*", f"{_linear_trend('y / factor')} AS trend")

    variance = f"sum(pow(y / factor - trend, 2)) {_BY_GEO} / (n - {FITTED_PARAMETERS})"
    leverage = (
        f"1 / n + pow(t - regr_avgx(y, t) {_BY_GEO}, 2) / regr_sxx(y, t) {_BY_GEO}"
    )
    with_margin = fitted.selectExpr(
        "*",
        f"{T_80} * sqrt({variance} * (1 + {leverage})) AS margin",
        f"double(sum(IF(t < 0, acv, 0)) {_BY_GEO}) / {HISTORY_MONTHS} AS flat_usd",
    )
    return with_margin.filter("t >= 0").selectExpr(
        "geo",
        "period",
        f"{_level_to_usd('trend')} AS forecast_usd",
        f"{_level_to_usd('trend - margin')} AS lower_usd",
        f"{_level_to_usd('trend + margin')} AS upper_usd",
        f"IF(period < {literal(month_start(run_date))}, acv, NULL) AS actual_usd",
        "flat_usd",
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return one row for closed months: forecast and baseline absolute error, interval coverage."""
    return forecast.filter("actual_usd IS NOT NULL").agg(
        *aliased_columns(
            n_months="count(*)",
            actual_usd="double(sum(actual_usd))",
            absolute_error="sum(abs(forecast_usd - actual_usd))",
            flat_guess_error="sum(abs(flat_usd - actual_usd))",
            share_in_range="avg(int(actual_usd BETWEEN lower_usd AND upper_usd))",
        )
    )


def _level_to_usd(level: str) -> str:
    return f"sign({level}) * pow(({level}) * factor, 2)"


def _linear_trend(y_expr: str) -> str:
    return (
        f"regr_intercept({y_expr}, t) {_BY_GEO} + t * regr_slope({y_expr}, t) {_BY_GEO}"
    )
