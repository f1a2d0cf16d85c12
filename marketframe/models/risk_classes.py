"""Cluster symbols into risk classes using k-means on mean absolute daily return and maximum drawdown."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.prices import compute_close_changes
from marketframe.schemas import SYMBOL_KEY
from marketframe.session import materialize

FEATURES = ["mean_move_pct", "mdd_pct"]
MIN_RETURNS = 60
MAX_ITERATIONS = 100
MAX_RESTARTS = 10


def risk_features(bars: DataFrame) -> DataFrame:
    """Compute the mean absolute daily return and maximum drawdown of symbols with enough history."""
    return (
        compute_close_changes(bars)
        .groupBy(*SYMBOL_KEY)
        .agg(
            F.expr("count(previous) AS n_returns"),
            F.expr(
                "avg(100D * abs(close_price - previous) / previous) AS mean_move_pct"
            ),
            F.expr("min(100D * (close_price - peak) / peak) AS mdd_pct"),
        )
        .filter(F.col("n_returns") >= MIN_RETURNS)
        .drop("n_returns")
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    return features.withColumn("features", array_to_vector(F.array(*scaled)))


def _fit_kmeans(features: DataFrame, n_classes: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for seed in range(MAX_RESTARTS):
        model = KMeans(k=n_classes, seed=seed, maxIter=MAX_ITERATIONS).fit(features)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"k-means did not find {n_classes} non-empty classes")


def risk_classes(bars: DataFrame, n_classes: int = 4) -> DataFrame:
    """Return each symbol's features and ``risk_class``, numbered from 1 by ascending mean absolute return."""
    features = materialize(risk_features(bars))
    n_classes = min(n_classes, features.select(*FEATURES).distinct().count())
    if n_classes < 2:
        return features.withColumn("risk_class", F.lit(1))
    scaled = _standardize_features(features)
    clustered = _fit_kmeans(scaled, n_classes).transform(scaled)
    # Safe to collect: there is only one row per cluster.
    cluster_means = (
        clustered.groupBy("prediction")
        .agg(F.avg("mean_move_pct").alias("move"))
        .collect()
    )
    clusters_by_risk = [
        row.prediction for row in sorted(cluster_means, key=lambda row: row.move)
    ]
    risk_class = F.array_position(F.lit(clusters_by_risk), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*features.columns, risk_class.alias("risk_class"))
