"""Models fitted on the stored prices and the saved watch lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketframe.models import (
    direction,
    luck,
    recommendations,
    risk_classes,
    risk_parity,
)
from marketframe.sources.inputs import read_input, read_inputs


def direction_classifier(
    spark: SparkSession, data_dir: str, score_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Return each symbol's probability of beating its market median next month, with the actual label."""
    return direction.predict_direction(read_input(spark, data_dir, "bars"), score_from)


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four classes from low to high risk, to help users diversify watch lists."""
    return risk_classes.risk_classes(read_input(spark, data_dir, "bars"))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give each symbol in a watch list an equal risk contribution."""
    return risk_parity.risk_parity_weights(
        *read_inputs(spark, data_dir, "runs", "bars")
    )


def watchlist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five symbols per watch list, flagging any match with its held-out code."""
    return recommendations.held_out_suggestions(
        *read_inputs(spark, data_dir, "runs", "symbols")
    )


def run_luck_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Monte Carlo test of how often random picks from the same watch list match or beat each run."""
    return luck.monte_carlo_test(*read_inputs(spark, data_dir, "runs", "bars"))
