"""Data quality, per-symbol and market-wide analytics on stored prices."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import correlation, market, prices, quality
from marketframe.schemas import SYMBOL_KEY
from marketframe.sources.inputs import read_input, read_inputs


def bars_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that would distort a chart or backtest, by symbol and defect type."""
    return quality.audit_bar_quality(read_input(spark, data_dir, "bars"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days that need backfilling in each symbol's history."""
    return quality.find_history_gaps(read_input(spark, data_dir, "bars"))


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each stored close for stock splits inferred from the feed's adjusted prices."""
    return prices.adjust_for_splits(*read_inputs(spark, data_dir, "feed_rows", "bars"))


def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return, maximum drawdown, and best and worst daily returns."""
    return prices.compute_symbol_performance(
        read_input(spark, data_dir, "bars")
    ).select(
        *SYMBOL_KEY,
        "n_closes",
        "first_close",
        "last_close",
        "total_return_pct",
        "mdd_pct",
        "best_day_pct",
        "worst_day_pct",
    )


def market_momentum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by momentum per market and day, as watchlist candidates."""
    return market.screen_by_momentum(read_input(spark, data_dir, "bars"))


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-month return of each momentum quintile, per market and month."""
    return market.compute_quintile_returns(read_input(spark, data_dir, "bars"))


def momentum_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress next-month returns on trailing 1-, 3-, 6- and 12-month returns, per market."""
    return market.fit_momentum_regression(read_input(spark, data_dir, "bars"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight benchmark index for each market, with advance and decline counts."""
    return market.compute_equal_weight_index(read_input(spark, data_dir, "bars"))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per market and year, to help assess outliers."""
    return market.estimate_return_quantiles(read_input(spark, data_dir, "bars"))


def watched_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between symbols on the same watchlist.

    A highly correlated watchlist offers little diversification.
    """
    return correlation.pair_correlations(*read_inputs(spark, data_dir, "runs", "bars"))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster correlated symbols that share a watchlist, as a proxy for sectors."""
    runs, bars = read_inputs(spark, data_dir, "runs", "bars")
    return correlation.correlation_clusters(
        correlation.pair_correlations(runs, bars), bars
    )
