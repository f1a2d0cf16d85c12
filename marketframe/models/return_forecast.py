"""Walk-forward return forecasts, retrained monthly on an expanding window.

The model is a ridge regression per market, with no intercept because it is only used to rank symbols.
Fitting requires only sums of products, so one aggregation and a cumulative sum yield all monthly models.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.prices import SYMBOL_DATE_WINDOW, filter_positive_closes
from marketframe.operators.skew import lookup_join
from marketframe.schemas import BAR_KEY
from marketframe.session import materialize

# Each feature is the log return between a (start, end) pair of lags, measured in closes.
FEATURES = {"last_week": (5, 0), "rest_of_month": (20, 5), "rest_of_quarter": (60, 20)}
# Forecast horizon, measured in closes.
HORIZON = 20
# Log returns are clipped to this magnitude so that stock splits do not dominate the fit.
MAX_MOVE = 0.3
# The ridge penalty keeps the system solvable even with a single training sample.
RIDGE_PER_SAMPLE = 1e-4

_MONTH = ["market", "month_start"]


def _samples(bars: DataFrame) -> DataFrame:
    """Compute each close's features, its forward return (``outcome``) and the date that became known."""

    def build_log_return_sql(start: int, end: int) -> str:
        change = f"lag(log_price, {end}) OVER {SYMBOL_DATE_WINDOW} - lag(log_price, {start}) OVER {SYMBOL_DATE_WINDOW}"
        return f"greatest(-{MAX_MOVE}D, least({MAX_MOVE}D, coalesce({change}, 0D)))"

    return (
        filter_positive_closes(bars)
        .selectExpr(*BAR_KEY, "ln(close_price) AS log_price")
        .selectExpr(
            *BAR_KEY,
            *(
                f"{build_log_return_sql(*lags)} AS {name}"
                for name, lags in FEATURES.items()
            ),
            f"{build_log_return_sql(0, -HORIZON)} AS outcome",
            f"lead(trade_date, {HORIZON}) OVER {SYMBOL_DATE_WINDOW} AS known_on",
        )
    )


def _moment_column_name(left: str, right: str) -> str:
    """Return the column name for the sum of products of two sample columns."""
    return "_by_".join(sorted([left, right]))


def _determinant_sql(matrix: list[list[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for col_idx, entry in enumerate(matrix[0]):
        minor = [row[:col_idx] + row[col_idx + 1 :] for row in matrix[1:]]
        terms.append(
            f"{'-' if col_idx % 2 else '+'} {entry} * {_determinant_sql(minor)}"
        )
    return f"({' '.join(terms)})"


def _weight_sql(feature: str) -> str:
    """Build SQL for a feature's ridge coefficient, solving the normal equations by Cramer's rule."""

    def build_determinant(columns: list[str]) -> str:
        penalty = f" + {RIDGE_PER_SAMPLE}D * n_samples"
        return _determinant_sql(
            [
                [
                    f"({_moment_column_name(row, column)}{penalty if row == column else ''})"
                    for column in columns
                ]
                for row in FEATURES
            ]
        )

    numerator_columns = ["outcome" if name == feature else name for name in FEATURES]
    return (
        f"{build_determinant(numerator_columns)} / {build_determinant(list(FEATURES))}"
    )


def monthly_models(bars: DataFrame) -> DataFrame:
    """Fit weights per market and month, using only outcomes known before the start of that month."""
    return _fit_monthly_models(materialize(_samples(bars)))


def _fit_monthly_models(samples: DataFrame) -> DataFrame:
    pairs = combinations_with_replacement([*FEATURES, "outcome"], 2)
    sum_terms = {
        "n_samples": "1",
        **{
            _moment_column_name(left, right): f"{left} * {right}"
            for left, right in pairs
        },
    }
    monthly_moments = (
        samples.filter("known_on IS NOT NULL")
        .groupBy("market", F.expr("trunc(known_on, 'month') AS month_start"))
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()))
    )
    months = samples.selectExpr(
        "market", "trunc(trade_date, 'month') AS month_start"
    ).distinct()
    training_window = "PARTITION BY market ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        months.join(monthly_moments, _MONTH, "left")
        .selectExpr(
            *_MONTH,
            *(f"sum({name}) OVER ({training_window}) AS {name}" for name in sum_terms),
        )
        .filter("n_samples > 0")
        .selectExpr(
            *_MONTH,
            "n_samples",
            *(f"{_weight_sql(name)} AS {name}_weight" for name in FEATURES),
        )
    )


def forecast_returns(bars: DataFrame) -> DataFrame:
    """Compute the ``forecast`` log return for each close that has a model, without look-ahead bias."""
    samples = materialize(_samples(bars))
    with_month = samples.selectExpr("*", "trunc(trade_date, 'month') AS month_start")
    forecast_sql = " + ".join(f"{name} * {name}_weight" for name in FEATURES)
    with_weights = lookup_join(
        with_month, materialize(_fit_monthly_models(samples)), _MONTH, ["code"], "inner"
    )
    return with_weights.selectExpr(*BAR_KEY, f"{forecast_sql} AS forecast")
