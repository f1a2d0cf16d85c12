"""Predict the probability that a symbol outperforms its market's median return next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.prices import (
    compute_consecutive_month_returns,
    month_close_sql,
    get_monthly_closes,
)
from marketframe.operators.skew import lookup_join
from marketframe.schemas import SYMBOL_KEY
from marketframe.session import materialize

LOOKBACK_MONTHS = (1, 3, 6)
# Scale for the tanh transform of log returns, which limits the effect of outliers such as stock splits.
MONTHLY_MOVE = 0.15
# The features are correlated and the signal is weak, so regularize to avoid overfitting.
REGULARIZATION = 0.2
# Clip probabilities away from 0 and 1, even if all training samples have the same label.
MIN_PROBABILITY = 0.001

_MONTH = ["market", "month_start"]


def _feature_sql(months: int) -> str:
    """Build SQL for the scaled log return over up to ``months`` months of available history."""
    log_return = f"ln(close_price / {month_close_sql(-months, 0)})"
    return f"tanh({log_return} / ({MONTHLY_MOVE} * sqrt({months})))"


def _lower_medians(samples: DataFrame) -> DataFrame:
    """Compute the exact lower median of ``next_pct`` per market and month from value counts.

    A sample is above the median if and only if it is above the lower median.
    """
    partition = f"PARTITION BY {', '.join(_MONTH)}"
    in_upper_half = f"2 * sum(count) OVER ({partition} ORDER BY next_pct) >= sum(count) OVER ({partition})"
    return (
        samples.groupBy(*_MONTH, "next_pct")
        .count()
        .selectExpr("*", f"{in_upper_half} AS reaches_middle")
        .filter("reaches_middle")
        .groupBy(*_MONTH)
        .agg(F.min("next_pct").alias("middle_pct"))
    )


def labelled_samples(bars: DataFrame) -> DataFrame:
    """Build one row per symbol and month, with ``features`` as of month end and next month's ``label``."""
    features_sql = f"array({', '.join(map(_feature_sql, LOOKBACK_MONTHS))}) AS features"
    samples = materialize(
        compute_consecutive_month_returns(
            get_monthly_closes(bars).selectExpr("*", features_sql)
        )
    )
    medians = materialize(_lower_medians(samples))
    return lookup_join(samples, medians, _MONTH, ["code"], "inner").selectExpr(
        *SYMBOL_KEY, "month_start", "int(next_pct > middle_pct) AS label", "features"
    )


def predict_direction(bars: DataFrame, score_from: date) -> DataFrame:
    """Score the months starting on or after ``score_from`` with a logistic regression.

    The model is trained only on samples whose label was known by that date. If there are none, every
    probability is 0.5.
    """
    samples = labelled_samples(bars).withColumn("features", array_to_vector("features"))
    training_samples = samples.filter(
        F.add_months("month_start", 1) < F.lit(score_from)
    )
    scoring_samples = samples.filter(F.col("month_start") >= F.lit(score_from))
    if training_samples.isEmpty():
        probability = F.lit(0.5)
    else:
        model = LogisticRegression(regParam=REGULARIZATION).fit(training_samples)
        # Score manually: the model references its session, which is not serializable after observing a metric.
        terms = (
            vector_to_array("features")[i] * float(w)
            for i, w in enumerate(model.coefficients.toArray())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    clipped = F.greatest(
        F.lit(MIN_PROBABILITY), F.least(F.lit(1 - MIN_PROBABILITY), probability)
    )
    return scoring_samples.select(
        *SYMBOL_KEY, "month_start", "label", clipped.alias("probability")
    )
